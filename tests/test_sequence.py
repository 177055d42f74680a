"""The ordering of rows in groups equals one plain window per group, whatever columns are read."""

from __future__ import annotations

import random

import pytest
from builders import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickpath.operators.sequence import sequence_rows

SCHEMA = "session_id string, action_time string, seq long, page_id long"


def plain(df, keys, order, carry):
    """The definition: one window over each whole group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.select(
        "*",
        F.row_number().over(w).cast("long").alias("step"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_last"),
        *[F.lead(c).over(w).alias(f"next_{c}") for c in carry],
    )


def ordered(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def random_rows(seed: int, hot: int):
    """Sessions over many hours with few distinct times, so equal times are common and seq decides."""
    rng, rows = random.Random(seed), []
    for s in range(30):
        for _ in range(hot if s == 3 else rng.randint(1, 9)):
            time = f"2024-01-0{rng.randint(1, 3)} {rng.randint(8, 12):02d}:0{rng.randint(0, 3)}:00"
            if rng.random() < 0.1:  # another way of writing times, ordered as text
                time = time.replace(" 0", "T")
            rows.append((f"s{s}", time, len(rows), rng.randint(1, 6)))
    return rows


@pytest.mark.parametrize("merging", ["true", "false"])
@pytest.mark.parametrize(
    "cols",
    [
        ["session_id", "step", "page_id", "is_last", "next_page_id"],
        ["session_id", "step", "action_time"],
        ["session_id", "step", "is_last"],
        ["next_page_id"],
    ],
)
def test_equals_plain_window(spark, cols, merging):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    df = spark.createDataFrame(random_rows(1, 1500), SCHEMA)
    args = (["session_id"], ["action_time", "seq"], ["page_id"])
    before = spark.conf.get(key)
    spark.conf.set(key, merging)
    try:
        assert ordered(sequence_rows(df, *args), cols) == ordered(plain(df, *args), cols)
    finally:
        spark.conf.set(key, before)


def test_equals_plain_window_on_the_log(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/user_visit_action.parquet").select("session_id", "action_time", "seq", "page_id").distinct()
    args = (["session_id"], ["action_time", "seq"], ["page_id"])
    cols = ["session_id", "action_time", "seq", "step", "is_last", "next_page_id"]
    got, want = sequence_rows(log, *args).select(*cols), plain(log, *args).select(*cols)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_groups_of_two_keys(spark):
    rows = [(f"f{i % 2}", *r) for i, r in enumerate(random_rows(9, 700))]
    df = spark.createDataFrame(rows, f"file_name string, {SCHEMA}")
    args = (["file_name", "session_id"], ["action_time", "seq"], ["page_id"])
    cols = ["file_name", "session_id", "step", "page_id", "is_last", "next_page_id"]
    assert ordered(sequence_rows(df, *args), cols) == ordered(plain(df, *args), cols)
