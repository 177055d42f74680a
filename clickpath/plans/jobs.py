"""Jobs over landed files and stored tables: ingest, clean, upsert, per-file runs, printed reports.

Library functions take their output locations as arguments. The
``(spark, data_dir)`` functions at the end of the module run a job over a data
folder and store under the session's shared folder (``clickpath.session``),
one location per table and data folder; a rerun replaces what the previous
run stored. Each storing job returns its stored result read back, so the
caller's action never recomputes the job. Two checks of landed files
(rejected and repeated files) only read.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.functions.text import category_line, conversion_line, session_list_line
from clickpath.operators import categories as cat
from clickpath.operators import files
from clickpath.operators import pageflow as pf
from clickpath.operators import sessions as ses
from clickpath.operators.forecast import forecast_demand
from clickpath.operators.sharing import shareable_actions
from clickpath.schema import DEFAULT_PATH, TOP_SESSIONS
from clickpath.session import table_dir
from clickpath.sources import landed
from clickpath.sources.tables import (
    ACTIONS,
    DAILY_COUNTS,
    read_actions,
    read_daily_counts,
    read_landed_lines,
)

LOAD_KEYS = ("file_name", "line_no", "landed_at")
LOADED_COLUMNS = [
    "file_name", "line_no", "date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
    "click_category_id", "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids",
    "pay_product_ids", "city_id", "landed_at",
]


# ---------------------------------------------------------------- storage helpers


def store(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def print_lines(lines: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write the ``line`` column as a text report, in ``order`` across the part files."""
    lines.orderBy(*order).select("line").write.mode("overwrite").text(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# ---------------------------------------------------------------- ingest


def landed_day(col: str = "landed_at"):
    """The day a file landed, ``yyyy-MM-dd``: the partition of the typed table."""
    return F.date_format(F.col(col), "yyyy-MM-dd")


def replace_files(lines: DataFrame, accepted: DataFrame, table_path: str) -> DataFrame:
    """Type the ``accepted`` lines and store them in the table at ``table_path``, in place of what it holds of the files in ``lines``.

    The table is partitioned by landing day. A run rewrites the days its
    files landed on and the days on which their older versions are stored: the stored rows of
    those days minus every file of this run, plus the accepted rows. So a rerun replaces a
    file's rows instead of adding them again, also when it lands on another day, and a file that is no longer
    accepted loses its old rows. A day left without rows keeps one row without a file name, which readers skip, since
    Spark does not replace a partition by nothing. The old rows that stay are checkpointed before the
    partitions they are read from are replaced.
    """
    spark = lines.sparkSession
    loaded = landed.typed_lines(accepted, LOAD_KEYS).withColumn("land_day", landed_day())
    run_files = lines.select("file_name").distinct()
    # The days of one run: a handful of values, used as a partition filter.
    days_of = lambda rows, day="land_day": {r[0] for r in rows.select(day).distinct().collect()}
    days = days_of(lines, landed_day())
    schema = loaded.schema
    merged = loaded
    if exists(spark, table_path):
        old = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
        rewritten = sorted(days | days_of(old.join(run_files, "file_name", "left_semi")))
        kept = old.where(F.col("land_day").isin(rewritten) & F.col("file_name").isNotNull()).join(run_files, "file_name", "left_anti").checkpoint()
        filled = days_of(kept) | days_of(accepted, landed_day())
        emptied = spark.createDataFrame([(d,) for d in rewritten if d not in filled], "land_day string")
        merged = kept.unionByName(loaded).unionByName(emptied, allowMissingColumns=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("land_day")
        .parquet(table_path)
    )
    stored = spark.read.schema(schema).option("basePath", table_path).parquet(table_path)
    return stored.where(F.col("land_day").isin(sorted(days))).join(run_files, "file_name", "left_semi").select(*LOADED_COLUMNS)


def ingest_landed(lines: DataFrame, table_path: str, rejected_path: str, quarantine_path: str) -> DataFrame:
    """Load every file whose lines all parse into the typed table at ``table_path``; see ``replace_files``.

    Each line is validated once: the malformed ones are stored at ``quarantine_path``, the files they belong to are counted from
    there into ``rejected_path``, and the lines of all other files are typed without another test.
    """
    malformed = store(landed.quarantine_lines(lines), quarantine_path)
    rejected = store(malformed.groupBy("file_name").agg(F.count("*").alias("malformed_lines")), rejected_path).select("file_name")
    return replace_files(lines, lines.join(rejected, "file_name", "left_anti"), table_path)


def repair_landed(lines: DataFrame, table_path: str, rejected_path: str, mended_path: str) -> DataFrame:
    """Load the files that ``ingest_landed`` rejects into its table, if mending small faults makes all their lines parse.

    ``mended_path`` keeps the lines of these files as mended (see ``landed.mend_lines``), ``rejected_path`` the files that stay out with
    their count of lines beyond repair. Run it after the ingest, which takes out what it rejects.
    """
    faulty = lines.join(landed.rejected_files(lines).select("file_name"), "file_name", "left_semi")
    mended = store(landed.mend_lines(faulty), mended_path)
    beyond = mended.where(F.col("reason").isNotNull()).groupBy("file_name").agg(F.count("*").alias("malformed_lines"))
    rejected = store(beyond, rejected_path).select("file_name")
    loaded = replace_files(mended, mended.join(rejected, "file_name", "left_anti"), table_path)
    return loaded.join(mended.select("file_name", "line_no", "repaired"), ["file_name", "line_no"]).select(*LOADED_COLUMNS, "repaired")


def deduplicate(actions: DataFrame, path: str, task_rows: int = 250_000) -> DataFrame:
    """Keep one copy of rows equal in every column and store the cleaned log.

    Rows are dealt to tasks of about ``task_rows`` before copies are looked for, so what a task holds
    in memory follows neither the log's size nor the size of its files.
    """
    tasks = max(actions.count() // task_rows + 1, actions.sparkSession.sparkContext.defaultParallelism)
    return store(actions.repartition(tasks, *actions.columns).distinct(), path)


def upsert_daily_counts(actions: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Replace the days the log covers in the stored daily counts and store the result.

    Stored rows of a day that the log has counts for are dropped; other stored
    rows stay (exact repeats once, distinct rows of one key summed). The result
    is checkpointed before it is written, so ``path`` may be the very table
    ``stored`` was read from.
    """
    new = cat.daily_category_action_counts(actions)
    old = (
        cat.distinct_stored_counts(stored)
        .groupBy("count_date", "category_id", "action_type")
        .agg(F.sum("n").cast("long").alias("n"))
    )
    kept = old.join(new.select("count_date").distinct(), "count_date", "left_anti")
    merged = kept.unionByName(new).checkpoint(eager=True)
    return store(merged, path)


def write_reports(actions: DataFrame, out_dir: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Compute and store the three reports; return the stored top categories.

    The stored top-category table (at most ten rows) feeds the session report,
    so the category ranking is computed once.
    """
    spark = actions.sparkSession
    top = store(cat.top_categories(actions), f"{out_dir}/top_categories")
    clicks = ses.click_actions(actions).join(F.broadcast(top.select("category_id")), "category_id", "left_semi")
    store(ses.rank_sessions(ses.session_click_counts(clicks), TOP_SESSIONS), f"{out_dir}/top_sessions_per_category")
    store(pf.page_conversion(actions, path), f"{out_dir}/page_conversion")
    return spark.read.parquet(f"{out_dir}/top_categories")


# ---------------------------------------------------------------- printed reports


def category_report(top: DataFrame, table_path: str, text_path: str) -> DataFrame:
    """Rank and ``CategoryCountInfo(...)`` line per ranked category; printed in rank order."""
    stored = store(top.select("rank", category_line().alias("line")), table_path)
    print_lines(stored, text_path, ["rank"])
    return stored


def session_report(nested: DataFrame, table_path: str, text_path: str) -> DataFrame:
    """One ``(category,List((session,clicks), ...))`` line per category."""
    stored = store(nested.select("category_id", session_list_line().alias("line")), table_path)
    print_lines(stored, text_path, ["category_id"])
    return stored


def conversion_report(conversion: DataFrame, table_path: str, text_path: str) -> DataFrame:
    """One ``from-to=rate`` line per step."""
    stored = store(conversion.select("from_page", "to_page", conversion_line().alias("line")), table_path)
    print_lines(stored, text_path, ["from_page", "to_page"])
    return stored


def report_text_logs(spark: SparkSession, logs: str, out_dir: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Read the text logs at ``logs``, store and print the three reports over all of them, return page conversion.

    A file with a malformed line adds nothing. The typed lines are stored once and read by each report. Lines of
    equal time are ordered by file, then by their place in it.
    """
    typed = landed.loadable_lines(landed.read_log_lines(spark, logs), keep=("file_name", "line_no"))
    actions = store(typed.withColumn("seq", F.struct("file_name", "line_no")), f"{out_dir}/actions")
    category_report(cat.top_categories(actions), f"{out_dir}/categories", f"{out_dir}/categories_text")
    nested = ses.nest_top_sessions(ses.top_sessions_per_category(actions))
    session_report(nested, f"{out_dir}/sessions", f"{out_dir}/sessions_text")
    conversion = store(pf.page_conversion(actions, path), f"{out_dir}/conversion")
    conversion_report(conversion, f"{out_dir}/conversion_lines", f"{out_dir}/conversion_text")
    return conversion


def refresh_daily_counts(lines: DataFrame, stored: DataFrame, path: str) -> DataFrame:
    """Bring the stored daily counts up to date with landed files, counting each file's content once."""
    copies = files.repeated_files(lines).select("file_name")
    loaded = landed.loadable_lines(lines).join(copies, "file_name", "left_anti")
    return upsert_daily_counts(loaded, stored, path)


# ---------------------------------------------------------------- per-file runs


def per_file_job(lines: DataFrame, kind: str, table_path: str, text_path: str) -> DataFrame:
    """Run one classic report per landed file and store and print the results.

    Files with a malformed line give no rows. ``kind`` is 'categories',
    'sessions' or 'conversion'.
    """
    loaded = landed.loadable_lines(lines)
    if kind == "categories":
        result = files.top_categories_per_file(loaded)
        stored = store(result, table_path)
        text = stored.select("file_name", "rank", F.concat_ws("\t", "file_name", category_line()).alias("line"))
        print_lines(text, text_path, ["file_name", "rank"])
    elif kind == "sessions":
        result = files.top_sessions_per_file(loaded)
        stored = store(result, table_path)
        nested = stored.groupBy("file_name", "category_id").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rank", "session_id", "click_count"))),
                lambda s: F.struct(s["session_id"].alias("session_id"), s["click_count"].alias("click_count")),
            ).alias("sessions")
        )
        text = nested.select("file_name", "category_id", F.concat_ws("\t", "file_name", session_list_line()).alias("line"))
        print_lines(text, text_path, ["file_name", "category_id"])
    elif kind == "conversion":
        result = files.page_conversion_per_file(loaded)
        stored = store(result, table_path)
        text = stored.select("file_name", "from_page", "to_page", F.concat_ws("\t", "file_name", conversion_line()).alias("line"))
        print_lines(text, text_path, ["file_name", "from_page", "to_page"])
    else:
        raise ValueError(f"unknown per-file report: {kind}")
    return stored


# ---------------------------------------------------------------- jobs over a data folder


def source_tag(data_dir: str) -> str:
    """A short stable name for a data folder, so each source keeps its own tables."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def source_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a job stores its table ``name`` for one data folder."""
    return table_dir(spark, f"{name}/source={source_tag(data_dir)}")


def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files of ``data_dir`` into the typed table; report rejects."""
    return ingest_landed(
        read_landed_lines(spark, data_dir),
        source_table(spark, data_dir, "landed_actions_by_day"),
        source_table(spark, data_dir, "ingest_rejected_files"),
        source_table(spark, data_dir, "ingest_quarantine"),
    )


def repair_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the rejected landed files that could be repaired, added to the typed table; reports the others."""
    return repair_landed(
        read_landed_lines(spark, data_dir),
        source_table(spark, data_dir, "landed_actions_by_day"),
        source_table(spark, data_dir, "files_beyond_repair"),
        source_table(spark, data_dir, "mended_lines"),
    )


def quarantine_action_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed landed line with its reason, stored as the quarantine table."""
    target = source_table(spark, data_dir, "quarantine")
    return store(landed.quarantine_lines(read_landed_lines(spark, data_dir)), target)


def rejected_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with malformed lines, and how many each has; such files do not load."""
    return landed.rejected_files(read_landed_lines(spark, data_dir))


def repeated_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that repeat an earlier file, with the original's name."""
    return files.repeated_files(read_landed_lines(spark, data_dir))


def category_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten categories of every landed file whose lines all parse."""
    return per_file_job(
        read_landed_lines(spark, data_dir), "categories",
        source_table(spark, data_dir, "file_top_categories"), source_table(spark, data_dir, "file_top_categories_text"),
    )


def session_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top sessions of every landed file's top categories."""
    return per_file_job(
        read_landed_lines(spark, data_dir), "sessions",
        source_table(spark, data_dir, "file_top_sessions"), source_table(spark, data_dir, "file_top_sessions_text"),
    ).select("file_name", "category_id", "session_id", "click_count", "rank")


def page_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-path conversion inside every landed file."""
    return per_file_job(
        read_landed_lines(spark, data_dir), "conversion",
        source_table(spark, data_dir, "file_page_conversion"), source_table(spark, data_dir, "file_page_conversion_text"),
    )


def dedupe_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action log without re-delivered copies, stored as a table."""
    return deduplicate(read_actions(spark, data_dir), source_table(spark, data_dir, f"{ACTIONS}_deduplicated"))


def upsert_daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily counts with the log's days recounted and replaced.

    The result always starts from the folder's own table, so it follows that table's changes.
    """
    target = source_table(spark, data_dir, f"upserted_{DAILY_COUNTS}")
    return upsert_daily_counts(read_actions(spark, data_dir), read_daily_counts(spark, data_dir), target)


def report_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three reports of the log and return the top categories."""
    return write_reports(read_actions(spark, data_dir), source_table(spark, data_dir, "reports"))


def category_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-categories report as printed lines."""
    top = cat.top_categories(read_actions(spark, data_dir))
    return category_report(top, source_table(spark, data_dir, "category_report"), source_table(spark, data_dir, "category_report_text"))


def session_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-sessions report as printed lines, one per category."""
    nested = ses.nest_top_sessions(ses.top_sessions_per_category(read_actions(spark, data_dir)))
    return session_report(nested, source_table(spark, data_dir, "session_report"), source_table(spark, data_dir, "session_report_text"))


def page_conversion_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-conversion report as printed ``from-to=rate`` lines."""
    conv = pf.page_conversion(read_actions(spark, data_dir))
    return conversion_report(conv, source_table(spark, data_dir, "conversion_report"), source_table(spark, data_dir, "conversion_report_text"))


def landed_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily counts after the days of the landed files were counted anew."""
    target = source_table(spark, data_dir, f"refreshed_{DAILY_COUNTS}")
    return refresh_daily_counts(read_landed_lines(spark, data_dir), read_daily_counts(spark, data_dir), target)


def landed_file_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after their last action files land, per landing day."""
    return files.landed_file_latency(read_landed_lines(spark, data_dir))


def shareable_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored copy of the log for outside analysts. Its secret is made for this run and kept nowhere, so no other copy has the same keys."""
    return store(shareable_actions(read_actions(spark, data_dir), secrets.token_bytes(32)), source_table(spark, data_dir, "shareable_actions"))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected events of each category in the coming week; the method's errors on the last stored week are stored beside it."""
    expected, errors = forecast_demand(read_daily_counts(spark, data_dir))
    store(errors, source_table(spark, data_dir, "demand_forecast_errors"))
    return store(expected, source_table(spark, data_dir, "demand_forecast"))
