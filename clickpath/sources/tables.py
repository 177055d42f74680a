"""Readers for the stored tables of a data folder.

Every table is Parquet, stored as ``<folder>/<name>.parquet``. Readers return
lazy DataFrames; Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.schema import ACTION_COLUMNS

ACTIONS = "user_visit_action"
LANDED_LINES = "visit_log_lines"
DAILY_COUNTS = "daily_category_counts"
PAGE_PATHS = "page_paths"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer input splits than the cluster has cores.

    A small table stored as one or two Parquet row groups is read by one or
    two tasks, which then do all the per-row work (parsing, expanding lists)
    alone. Such a scan is redistributed round-robin over the default
    parallelism; a large table already has more splits than cores and is left
    as it is, so this never adds a shuffle at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed action log: 13 logged fields plus the collector offset ``seq``."""
    return read_table(spark, data_dir, ACTIONS).select(*ACTION_COLUMNS)


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text files, one row per line: file_name, line_no, line, landed_at."""
    return spread(read_table(spark, data_dir, LANDED_LINES).select("file_name", "line_no", "line", "landed_at"))


def read_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored counts per day, category and action type."""
    return read_table(spark, data_dir, DAILY_COUNTS).select("count_date", "category_id", "action_type", "n")


def read_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page paths: path_id, path_name, step, page_id."""
    return read_table(spark, data_dir, PAGE_PATHS).select("path_id", "path_name", "step", "page_id")
