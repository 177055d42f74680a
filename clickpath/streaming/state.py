"""Versioned result tables for ``foreachBatch`` sinks that survive restarts.

A micro-batch writes its result as version ``v=<batch_id>`` under a root
folder, computed from the newest version below that id. Spark replays a batch
that had not committed before a stop with the same id and the same input, so
the replay rewrites the same version from the same base: each batch lands
exactly once. Readers take the newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return fs.exists(hpath)


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers under ``root`` (a version is committed once _SUCCESS exists)."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_below(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    vs = [v for v in versions(spark, root) if below is None or v < below]
    return vs[-1] if vs else None


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def read_version(spark: SparkSession, root: str, version: int | None, schema) -> DataFrame:
    """The table at ``version``, or an empty table of ``schema`` when there is none."""
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame:
    return read_version(spark, root, latest_below(spark, root), schema)


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))
