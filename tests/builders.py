"""Small action logs built inside the tests, with the log's defaults for unnamed fields."""

from __future__ import annotations

import os

from clickpath.schema import ACTION_SCHEMA

DEFAULTS = dict(
    date="2024-01-01",
    user_id=1,
    session_id="s1",
    page_id=1,
    action_time=None,
    search_keyword="null",
    click_category_id=-1,
    click_product_id=-1,
    order_category_ids="null",
    order_product_ids="null",
    pay_category_ids="null",
    pay_product_ids="null",
    city_id=1,
    seq=None,
)


def data_dir(name: str) -> str:
    """A folder of stored test tables; TEST_DATA_DIR names the one that holds them all."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def action(seq: int, **fields) -> tuple:
    row = dict(DEFAULTS)
    row["seq"] = seq
    row["action_time"] = f"2024-01-01 10:00:{seq % 60:02d}"
    row.update(fields)
    return tuple(row[f.name] for f in ACTION_SCHEMA.fields)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, ACTION_SCHEMA)


def golden(spark):
    """Thirteen rows covering clicks, lists, ordering, reloads and precedence."""

    def r(seq, session, page, ss, click=-1, orders="null", pays="null", keyword="null"):
        return action(
            seq,
            session_id=session,
            page_id=page,
            action_time=f"2024-01-01 10:00:{ss}",
            click_category_id=click,
            order_category_ids=orders,
            pay_category_ids=pays,
            search_keyword=keyword,
        )

    rows = [
        r(1, "s1", 1, "01", click=1),
        r(2, "s1", 2, "02", click=1),
        r(3, "s1", 3, "03", orders="1,2"),
        r(4, "s1", 4, "04", pays="1,2"),
        r(5, "s2", 1, "01", keyword="phone"),
        r(6, "s2", 20, "02", click=2),
        r(7, "s2", 2, "03", click=1),
        r(8, "s3", 2, "09", click=2),
        r(9, "s3", 1, "05", click=2),
        r(10, "s3", 1, "04", orders="2,2,3"),
        r(11, "s4", 5, "01", click=4, orders="9", pays="9"),
        r(12, "s4", 6, "02", orders="3", pays="9"),
        r(13, "s4", 1, "03", pays="5"),
    ]
    return actions_df(spark, rows)
