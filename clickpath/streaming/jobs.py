"""Structured Streaming jobs: running counts, a live top ten, transitions, ingest, hourly clicks.

Every job reads files landing in a folder (``readStream`` with an explicit
schema), keeps its progress in a checkpoint folder and writes a result that a
restart continues rather than repeats:

* counts and the top ten use Spark's own streaming aggregation state;
* transitions keep their per-session state as tables, because a late row must
  be put back into its session's time order, which a fixed-size state cannot
  do;
* ingest commits each batch of whole landed files as one folder;
* hourly clicks follow an event-time watermark with a one-hour delay, which moves with every landing, also
  inside a batch; the windows still open are kept as a table.

``foreachBatch`` sinks write one folder per batch id (``clickpath.streaming.state``):
a replayed batch rewrites its own folder from the same input and state, so no
batch is lost or counted twice. Each ``run_*`` function drains what has landed
(``availableNow``) and returns the newest result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpath.functions.actions import event_time
from clickpath.operators.categories import category_action_counts, category_events, count_by_type, rank_categories
from clickpath.operators.pageflow import count_transitions
from clickpath.operators.sequence import HOUR_PREFIX
from clickpath.schema import NO_CLICK, ACTION_SCHEMA, LANDED_SCHEMA
from clickpath.sources import landed
from clickpath.streaming import state

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("category_id", T.StringType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
TOTALS_SCHEMA = T.StructType(
    [T.StructField("category_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("click_count", "order_count", "pay_count")]
)
TRANSITION_SCHEMA = T.StructType(
    [
        T.StructField("from_page", T.LongType()),
        T.StructField("to_page", T.LongType()),
        T.StructField("transitions", T.LongType()),
    ]
)
SEEN_ROW_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("closed", T.BooleanType()),
    ]
)
# ``latest`` is the greatest event time of a window.
OPEN_SCHEMA = T.StructType(WINDOW_SCHEMA.fields[:3] + [T.StructField("latest", T.TimestampType())])


def action_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Action rows from Parquet files landing in ``source_dir``, oldest file first."""
    return (
        spark.readStream.schema(ACTION_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def landed_line_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines (file_name, line_no, line, landed_at) from Parquet files in ``source_dir``.

    A batch takes in all that has landed since the one before, so the number of batches does not
    follow the number of files, and lines that landed together stay together.
    """
    return spark.readStream.schema(LANDED_SCHEMA).parquet(source_dir)


def _drain(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- running category counts


def _publish(root: str):
    """foreachBatch body for complete-mode results: the batch is the whole current table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        state.write_version(batch, root, batch_id)

    return apply


def run_category_counts(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, result_root: str, files_per_batch: int = 1
) -> DataFrame:
    """Keep events per (category_id, action_type) up to date as action files land.

    The running totals live in Spark's aggregation state (one row per pair,
    however many rows arrive); complete mode hands every batch the whole
    table, which is written as that batch's version.
    """
    counts = category_action_counts(action_stream(spark, source_dir, files_per_batch))
    _drain(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publish(result_root))
    )
    return state.read_latest(spark, result_root, COUNT_SCHEMA)


# ---------------------------------------------------------------- live top ten


def run_top_categories(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, result_root: str, n: int = 10, files_per_batch: int = 1
) -> DataFrame:
    """Publish the current top ``n`` categories after every batch.

    Totals per category live in Spark's aggregation state; complete mode hands
    each batch the whole (per-category, so small) totals table, which is ranked
    and written as that batch's version of the top list.
    """
    totals = count_by_type(category_events(action_stream(spark, source_dir, files_per_batch), keep=()), ["category_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        state.write_version(rank_categories(batch, n), result_root, batch_id)

    _drain(
        totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(publish)
    )
    top_schema = T.StructType([T.StructField("rank", T.LongType())] + TOTALS_SCHEMA.fields)
    return state.read_latest(spark, result_root, top_schema)


# ---------------------------------------------------------------- transitions with late rows


def _transition_batch(root: str, task_rows: int = 250_000):
    """foreachBatch body that keeps exact transition counts under late arrivals.

    Sessions are cut into hourly pieces, as ``count_transitions`` does, so that a crawler's session is spread over many
    tasks. New rows change the pairs inside their own pieces and those between a piece and its neighbours.
    So the stored rows that matter are all rows of the pieces that got new ones, and of the session's other pieces
    only the first and last. The counts change by pairs(stored + new) - pairs(stored); the inside of other
    pieces is the same in both.

    Rows are stored by arrival batch and day (the date prefix of action_time), and a batch reads only the days
    it has rows of. First and last rows are a table of their own. New rows are dealt by time to tasks of
    about ``task_rows``.
    """
    rows_root = f"{root}/rows"
    ends_root = f"{root}/piece_ends"
    piece = ["session_id", "piece"]

    def stored(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
        if not state.exists(spark, path):
            rows = spark.createDataFrame([], SEEN_ROW_SCHEMA)
        else:
            rows = spark.read.schema(SEEN_ROW_SCHEMA).option("basePath", path).parquet(path).where(F.col("batch") < batch_id)
        return rows.withColumn("piece", F.substring("action_time", 1, HOUR_PREFIX))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("session_id", "action_time", "seq", "page_id").withColumns(
            {"day": F.concat(F.lit("d"), F.substring("action_time", 1, 10)), "piece": F.substring("action_time", 1, HOUR_PREFIX)}
        )
        n = new.count()
        if not n:
            return
        new = new.repartitionByRange(n // task_rows + 1, "action_time", "session_id", "seq").persist()
        prev_counts = state.read_version(
            spark, f"{root}/counts", state.latest_below(spark, f"{root}/counts", batch_id), TRANSITION_SCHEMA
        )
        days = [r.day for r in new.select("day").distinct().collect()]
        touched = new.select(*piece).distinct()
        inside = stored(spark, rows_root, batch_id).where(F.col("day").isin(days)).join(touched, piece, "left_semi")
        others = stored(spark, ends_root, batch_id).join(touched.select("session_id").distinct(), "session_id", "left_semi")
        columns = ["session_id", "action_time", "seq", "page_id"]
        known = inside.select(*columns).unionByName(others.join(touched, piece, "left_anti").select(*columns))
        plus = count_transitions(known.unionByName(new.select(*columns)))
        minus = count_transitions(known).withColumn("transitions", -F.col("transitions"))
        merged = (
            prev_counts.unionByName(plus)
            .unionByName(minus)
            .groupBy("from_page", "to_page")
            .agg(F.sum("transitions").cast("long").alias("transitions"))
            .where(F.col("transitions") != 0)
        )
        state.write_version(merged, f"{root}/counts", batch_id)
        new.drop("piece").write.mode("overwrite").partitionBy("day").parquet(f"{rows_root}/batch={batch_id}")
        row = F.struct("action_time", "seq", "page_id")
        ends = new.groupBy(*piece).agg(F.array_distinct(F.array(F.min(row), F.max(row))).alias("ends"))
        ends.select("session_id", F.inline("ends")).write.mode("overwrite").parquet(f"{ends_root}/batch={batch_id}")
        new.unpersist()

    return apply


def run_transition_counts(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, result_root: str, files_per_batch: int = 1
) -> DataFrame:
    """Count page-to-page transitions as action files land, late rows included."""
    stream = action_stream(spark, source_dir, files_per_batch)
    _drain(
        stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(_transition_batch(result_root))
    )
    return state.read_latest(spark, f"{result_root}/counts", TRANSITION_SCHEMA)


# ---------------------------------------------------------------- continuous ingest


def _ingest_batch(table_path: str, quarantine_path: str):
    """foreachBatch body: one batch of whole landed files is one commit.

    The valid files' rows and the malformed lines each go to the batch's own
    folder, written in one job; a replayed batch overwrites its folder with
    the same rows, so nothing is lost or loaded twice.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        landed.quarantine_lines(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
        landed.loadable_lines(batch).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    return apply


def run_ingest(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load landed files as they arrive; each file is committed whole or not at all.

    A batch holds all files that landed since the one before, each of them whole.
    Its valid files are appended to the typed table as the batch's folder, and
    its malformed lines go to the quarantine table. The stream's checkpoint
    records which files were committed, so a restart resumes after them.
    """
    _drain(
        landed_line_stream(spark, source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_ingest_batch(table_path, quarantine_path))
    )
    schema = landed.loadable_lines(spark.createDataFrame([], LANDED_SCHEMA)).schema
    columns = ["file_name", "line_no", *[f for f in schema.fieldNames() if f not in ("file_name", "line_no", "landed_at")], "landed_at"]
    if not state.exists(spark, table_path):
        return spark.createDataFrame([], schema).select(*columns)
    with_batch = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
    return spark.read.schema(with_batch).option("basePath", table_path).parquet(table_path).select(*columns)


# ---------------------------------------------------------------- hourly clicks with a watermark


def landing_counts(lines: DataFrame) -> DataFrame:
    """Lines per landing, clock hour and category, with the greatest event time of each: landed_at and ``OPEN_SCHEMA``.

    Lines are judged one by one (a malformed line is skipped, its file's other lines count).
    Lines without a click are counted under category -1, since they move the watermark too.
    """
    valid = landed.typed_lines(landed.check_lines(lines).where(F.col("reason").isNull()), keep=("landed_at",))
    # A time is costly to read: the text is taken out of its line once, and lines without a time are left out after grouping.
    time = F.get(F.transform(F.array("action_time"), event_time), 0)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)
    counts = valid.groupBy("landed_at", hour.alias("window_start"), F.col("click_category_id").cast("string").alias("category_id"))
    return counts.agg(F.count("*").alias("clicks"), F.max(time).alias("latest")).where(F.col("window_start").isNotNull())


def hourly_clicks(counts: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Lines per clock hour and category from ``landing_counts``, late lines dropped: ``OPEN_SCHEMA`` and closed.

    Lines that landed together share a watermark: the greatest event time of all earlier landings, clicks or not,
    less ``delay``. Lines whose hour ended at or before it are dropped. Windows that earlier batches left open come
    without ``landed_at``, as the first landing. They hold the greatest event time so far, since its own hour is still open.
    ``closed`` tells which windows are final after the last landing.
    """

    def ended(latest: str):
        return F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.col(latest) - F.expr(f"INTERVAL {delay}")

    earlier = Window.orderBy(F.asc_nulls_first("_landed")).rowsBetween(Window.unboundedPreceding, -1)  # one row for each landing
    landings = counts.groupBy(F.col("landed_at").alias("_landed")).agg(F.max("latest").alias("_latest"))
    landings = landings.select("_landed", F.max("_latest").over(earlier).alias("_before"))
    in_time = counts.join(landings, F.col("landed_at").eqNullSafe(F.col("_landed"))).where(F.col("_before").isNull() | ~ended("_before"))
    windows = in_time.groupBy("window_start", "category_id").agg(F.sum("clicks").alias("clicks"), F.max("latest").alias("latest"))
    newest = counts.agg(F.max("latest").alias("_newest"))
    return windows.crossJoin(F.broadcast(newest)).withColumn("closed", ended("_newest")).drop("_newest")


def _window_batch(root: str):
    """foreachBatch body: windows that this batch closed are written once, under its id; the others are the next batch's state."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = state.read_version(spark, f"{root}/open", state.latest_below(spark, f"{root}/open", batch_id), OPEN_SCHEMA)
        counts = landing_counts(batch).unionByName(before.withColumn("landed_at", F.lit(None).cast("timestamp"))).persist()
        windows = hourly_clicks(counts)
        clicked = windows.where(F.col("closed") & (F.col("category_id") != str(NO_CLICK)))
        clicked.select(*WINDOW_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{root}/closed/batch={batch_id}")
        state.write_version(windows.where(~F.col("closed")).select(*OPEN_SCHEMA.fieldNames()), f"{root}/open", batch_id)
        counts.unpersist()

    return apply


def run_hourly_clicks(spark: SparkSession, source_dir: str, checkpoint_dir: str, result_root: str) -> DataFrame:
    """Hourly clicks per category as landed files arrive, however many landings a batch takes in.

    A window is written once, as soon as the watermark passes its end. The windows still open
    when the input ends follow from the last batch's state, with ``closed`` false; they stay in the
    state, so a later run goes on counting them.
    """
    _drain(
        landed_line_stream(spark, source_dir)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_window_batch(result_root))
    )
    still_open = state.read_latest(spark, f"{result_root}/open", OPEN_SCHEMA).where(F.col("category_id") != str(NO_CLICK))
    still_open = still_open.withColumn("closed", F.lit(False)).select(*WINDOW_SCHEMA.fieldNames())
    if not state.exists(spark, f"{result_root}/closed"):
        return still_open
    closed = spark.read.schema(WINDOW_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{result_root}/closed")
    return closed.unionByName(still_open)
