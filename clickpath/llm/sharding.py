"""Divide documents into shards of nearly equal bytes with a k-d tree over their metadata.

A node of the tree holds some shards' worth of documents. It is split along the
metadata dimension in which its documents spread most, at the weighted median (or the
matching quantile for an odd number of shards), until every leaf is one shard.
So a shard holds documents that are alike, and its size doesn't depend on
how the metadata are distributed. All nodes of a level are split at once; medians
come from running totals of bytes, so no task and no driver holds a node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.running import running_total
from clickpath.session import shared_dir


def ranked_texts(groups: DataFrame, column: str) -> DataFrame:
    """The column's texts replaced by their places among all distinct ones, in order."""
    values = groups.select(F.col(column).alias("_text")).distinct().withColumn("_one", F.lit(1))
    places = running_total(values, [], ["_text"], "_one", "_place").select("_text", F.col("_place").cast("double").alias("_place"))
    return groups.join(places, F.col(column) == F.col("_text")).withColumn(column, F.col("_place")).drop("_text", "_place")


def shard_by_tree(
    rows: DataFrame, size: str, dimensions: Sequence[str], together: str, shards: int | None = None, target_bytes: int | None = None
) -> DataFrame:
    """Add ``shard``, from 0; rows with the same ``together`` value share one.

    ``size`` is a row's bytes and ``dimensions`` are numeric columns (null counts as
    0) or texts (null counts as empty), which lie in alphabetical order, evenly apart. Give the number of shards, or the bytes that a shard should reach. A group of
    rows larger than a shard makes its shard that large. ``together`` must not be
    null. An empty table gives an empty result.
    """
    shared_dir(rows.sparkSession)
    dims = [f"_d{i}" for i in range(len(dimensions))]
    texts = [d for c, d in zip(dimensions, dims, strict=True) if rows.schema[c].dataType.simpleString() == "string"]
    value = lambda c, d: F.coalesce(F.col(c), F.lit("")) if d in texts else F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    groups = rows.groupBy(F.col(together).alias("_group")).agg(
        F.coalesce(F.sum(size), F.lit(0)).alias("_size"), *[F.min(value(c, d)).alias(d) for c, d in zip(dimensions, dims, strict=True)]
    )
    groups = groups.checkpoint()
    for d in texts:
        groups = ranked_texts(groups, d)
    groups = groups.checkpoint() if texts else groups
    whole = groups.agg(F.sum("_size").alias("size"), *[(F.max(d) - F.min(d)).alias(d) for d in dims]).first()
    if shards is None:
        shards = max(1, math.ceil((whole["size"] or 0) / target_bytes))
    nodes = groups.withColumn("_first", F.lit(0)).withColumn("_count", F.lit(shards))
    for _ in range(math.ceil(math.log2(shards))):
        spreads = [F.struct(((F.max(d) - F.min(d)) / F.lit(whole[d] or 1.0)).alias("width"), F.lit(i).alias("i")) for i, d in enumerate(dims)]
        stats = nodes.groupBy("_first").agg(F.sum("_size").alias("_all"), F.array_max(F.array(*spreads))["i"].alias("_widest"))
        wide = nodes.join(stats.withColumnRenamed("_first", "_node"), F.col("_first") == F.col("_node"))
        wide = wide.withColumn("_along", F.element_at(F.array(*dims), F.col("_widest") + 1))
        placed = running_total(wide, ["_first"], ["_along", "_group"], "_size", "_end")
        low = F.floor(F.col("_count") / 2)
        right = (F.col("_end") - F.col("_size") / 2) * F.col("_count") >= F.col("_all") * low
        split = F.col("_count") > 1
        nodes = placed.select(
            "_group",
            "_size",
            *dims,
            F.when(split & right, F.col("_first") + low).otherwise(F.col("_first")).cast("int").alias("_first"),
            F.when(split, F.when(right, F.col("_count") - low).otherwise(low)).otherwise(F.col("_count")).cast("int").alias("_count"),
        )
    leaves = nodes.select("_group", F.col("_first").alias("shard"))
    return rows.join(leaves, F.col(together) == F.col("_group")).select(*rows.columns, "shard")


def number_slots(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``slot``: each row's place in its shard, gapless from 0."""
    counted = running_total(rows.withColumn("_one", F.lit(1)), ["shard"], order, "_one", "slot")
    return counted.withColumn("slot", F.col("slot") - 1).drop("_one")
