"""Running totals inside ordered groups, however large a group is."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import shared_dir

_RANGE = "_range"


def running_total(rows: DataFrame, keys: Sequence[str], order: Sequence[str], weight: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``weight`` over the rows of the same keys up to this one.

    A window over a group would sort it in one task. Here the rows are cut into
    ranges of (keys, order), which split a large group over as many tasks as
    it needs; each range adds up its own rows and starts from the sum of the ranges
    before it. The ranges are stored first, since Spark would otherwise be free to
    cut them anew for each of the two reads. Rows equal in keys and order must be
    equal in weight for the result to be the same in every run. Keys may be null.
    """
    shared_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(*keys, *order).withColumn(_RANGE, F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*keys).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(_RANGE, *keys).agg(F.sum(weight).alias("_sum"))
    starts = starts.select(_RANGE, *[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(_RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = " AND ".join([f"{_RANGE} = _of", *[f"`{k}` <=> `_{k}`" for k in keys]])
    joined = ranged.join(starts.withColumnRenamed(_RANGE, "_of"), F.expr(same))
    return joined.withColumn(total, F.col("_start") + F.sum(weight).over(inside)).select(*rows.columns, total)
