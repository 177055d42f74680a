"""Category counting and ranking: who gets clicked, ordered and paid.

Every action row has at most one type (click before order before pay). A click
is one event on its category; an order or a payment is one event per item of
its comma list, items kept verbatim. The counts per category and the ranking
on (clicks, orders, payments) are built from those events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.actions import (
    action_type,
    canonical_integer_text,
    click_category,
    has_click,
    has_list,
    split_ids,
)
from clickpath.schema import TOP_CATEGORIES

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def classify_actions(actions: DataFrame) -> DataFrame:
    """Adds ``action_type``: 'click', else 'order', else 'pay', else NULL."""
    return actions.withColumn("action_type", action_type())


def action_flags(actions: DataFrame) -> DataFrame:
    """Per row: which of click, order and payment it carries, and the winning type."""
    return actions.select(
        "seq",
        has_click().alias("has_click"),
        has_list("order_category_ids").alias("has_order"),
        has_list("pay_category_ids").alias("has_pay"),
        action_type().alias("action_type"),
    )


def conflicting_actions(actions: DataFrame) -> DataFrame:
    """Rows that carry at least two of a click, an order and a payment."""
    flags = action_flags(actions)
    n = sum(F.col(c).cast("int") for c in ("has_click", "has_order", "has_pay"))
    return flags.where(n >= 2)


def event_items(kind: Column, click_value: Column, order_list: Column, pay_list: Column) -> Column:
    """The items an action row contributes: one click value, or a split list."""
    return (
        F.when(kind == "click", F.array(click_value))
        .when(kind == "order", split_ids(order_list))
        .when(kind == "pay", split_ids(pay_list))
    )


def category_events(actions: DataFrame, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per category event: ``keep`` columns, ``category_id``, ``action_type``.

    A click gives its category as decimal text; an order or a payment gives one
    event per list item (see ``split_ids``). Rows without a type give nothing.
    The filter, the typing and the expansion happen in one pass over the rows.
    """
    kind = action_type()
    items = event_items(
        kind,
        click_category(),
        F.col("order_category_ids"),
        F.col("pay_category_ids"),
    )
    typed = actions.select(*keep, kind.alias("action_type"), items.alias("_items"))
    return typed.select(*keep, F.explode("_items").alias("category_id"), "action_type")


def count_by_type(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Click, order and pay counts of ``events`` per ``keys`` (one pass, partial aggregation)."""
    t = F.col("action_type")
    return events.groupBy(*keys).agg(
        F.count_if(t == "click").alias("click_count"),
        F.count_if(t == "order").alias("order_count"),
        F.count_if(t == "pay").alias("pay_count"),
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment totals for every category with an event."""
    return count_by_type(category_events(actions, keep=()), ["category_id"])


def category_action_counts(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Events per (``keys``, category_id, action_type); only pairs that occur."""
    events = category_events(actions, keep=list(keys))
    return events.groupBy(*keys, "category_id", "action_type").agg(F.count("*").alias("n"))


def daily_category_action_counts(actions: DataFrame) -> DataFrame:
    """Events per logged day (the ``date`` column as stored), category and type."""
    return category_action_counts(actions.withColumnRenamed("date", "count_date"), ["count_date"])


def merge_action_counts(*counts: DataFrame) -> DataFrame:
    """Key-wise sum of long count tables; a key missing on one side adds 0."""
    merged = counts[0].select("category_id", "action_type", "n")
    for other in counts[1:]:
        merged = merged.unionByName(other.select("category_id", "action_type", "n"))
    return merged.groupBy("category_id", "action_type").agg(F.sum("n").cast("long").alias("n"))


def pivot_action_counts(counts: DataFrame, keys: Sequence[str] = ("category_id",)) -> DataFrame:
    """Long (category_id, action_type, n) -> wide click/order/pay counts, 0 for gaps.

    The three types are fixed, so conditional sums replace ``pivot`` and need
    no extra pass to find the pivot values.
    """
    t = F.col("action_type")
    return counts.groupBy(*keys).agg(
        *[
            F.coalesce(F.sum(F.when(t == kind, F.col("n"))), F.lit(0)).cast("long").alias(f"{kind}_count")
            for kind in ("click", "order", "pay")
        ]
    )


def distinct_stored_counts(stored: DataFrame) -> DataFrame:
    """Stored daily counts with exact repeats (a day written twice) kept once."""
    return stored.select("count_date", "category_id", "action_type", "n").distinct()


def audit_daily_counts(stored: DataFrame, actions: DataFrame) -> DataFrame:
    """Stored daily counts that disagree with a recount of the log, on days that both sides have.

    A key missing on one side counts as 0 there.
    """
    key = ["count_date", "category_id", "action_type"]
    none = F.lit(None).cast("long")
    kept = distinct_stored_counts(stored).select(*key, F.col("n").alias("stored_n"), none.alias("log_n"))
    counted = daily_category_action_counts(actions).select(*key, none.alias("stored_n"), F.col("n").alias("log_n"))
    both = kept.unionByName(counted).groupBy(*key).agg(F.sum("stored_n").alias("stored_n"), F.sum("log_n").alias("log_n"))
    day = Window.partitionBy("count_date")
    shared = both.withColumn("_shared", F.bool_or(F.col("stored_n").isNotNull()).over(day) & F.bool_or(F.col("log_n").isNotNull()).over(day))
    filled = shared.where("_shared").select(*key, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_n", "log_n")])
    return filled.where("stored_n <> log_n").withColumn("difference", F.col("log_n") - F.col("stored_n"))


def ranking_order(id_col: str = "category_id") -> list[Column]:
    """Clicks, then orders, then payments descending; ties by id in code point order."""
    return [F.col(c).desc() for c in COUNT_COLUMNS] + [F.col(id_col).asc()]


def rank_top(counts: DataFrame, n: int, order: list[Column], partition: Sequence[str] = ()) -> DataFrame:
    """Keep the first ``n`` rows per ``partition`` in ``order``, numbered 1..n.

    ``row_number() <= n`` lets Spark insert a partial ``WindowGroupLimit``
    before the exchange, so each map task forwards at most ``n`` rows per group.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= n)


def rank_categories(counts: DataFrame, n: int = TOP_CATEGORIES, partition: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` categories (per ``partition``) by the lexicographic three-count order."""
    ranked = rank_top(counts, n, ranking_order(), partition)
    return ranked.select(*partition, "rank", "category_id", *COUNT_COLUMNS)


def top_categories(actions: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` categories ranking highest by clicks, then orders, then payments."""
    return rank_categories(category_counts(actions), n)


def top_categories_by(actions: DataFrame, group: str, n: int = TOP_CATEGORIES) -> DataFrame:
    """``top_categories`` within each value of ``group`` (a day, a city, a file)."""
    counts = count_by_type(category_events(actions, keep=[group]), [group, "category_id"])
    return rank_categories(counts, n, partition=[group])


def category_conversion_ratios(actions: DataFrame) -> DataFrame:
    """Orders per click and payments per order of every category; NULL on a zero base."""
    counts = category_counts(actions)

    def ratio(num: str, den: str) -> Column:
        return F.when(F.col(den) != 0, F.col(num) / F.col(den))

    return counts.select(
        "category_id",
        *COUNT_COLUMNS,
        ratio("order_count", "click_count").alias("order_per_click"),
        ratio("pay_count", "order_count").alias("pay_per_order"),
    )


def odd_category_ids(actions: DataFrame) -> DataFrame:
    """List items that are not plain integers ('', ' 7', '07', 'NULL'), per type."""
    events = category_events(actions, keep=())
    return (
        events.where(~canonical_integer_text(F.col("category_id")))
        .groupBy("category_id", "action_type")
        .agg(F.count("*").alias("n"))
    )


def product_events(actions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per product event, with ``keep`` columns; the type is decided on the category columns."""
    kind = action_type()
    click_product = F.when(has_click("click_product_id"), F.array(F.col("click_product_id").cast("string"))).otherwise(
        F.array().cast("array<string>")
    )
    items = (
        F.when(kind == "click", click_product)
        .when(kind == "order", F.when(has_list("order_product_ids"), split_ids("order_product_ids")))
        .when(kind == "pay", F.when(has_list("pay_product_ids"), split_ids("pay_product_ids")))
    )
    typed = actions.select(*keep, kind.alias("action_type"), items.alias("_items"))
    return typed.select(*keep, F.explode("_items").alias("product_id"), "action_type")


def top_products(actions: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` products ranking highest by clicks, then orders, then payments."""
    counts = count_by_type(product_events(actions), ["product_id"])
    ranked = rank_top(counts, n, ranking_order("product_id"))
    return ranked.select("rank", "product_id", *COUNT_COLUMNS)
