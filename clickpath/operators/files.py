"""Per-file runs over landed files, and detection of files that landed twice.

The three classic reports (top categories, their top sessions, page
conversion) can be run once per landed file, as a batch program run on that
file would. Here every file is a group key of one Spark job: the files are
parsed together and each report is grouped by ``file_name`` as well, so many
small files share one plan instead of one job each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import event_time
from clickpath.operators.categories import rank_top, top_categories_by
from clickpath.operators.pageflow import count_transitions, page_visits, path_edges, step_conversion
from clickpath.schema import DEFAULT_PATH, TOP_CATEGORIES, TOP_SESSIONS
from clickpath.sources.landed import parse_lines


def top_categories_per_file(loaded: DataFrame, n: int = TOP_CATEGORIES) -> DataFrame:
    """Each file's ``n`` top categories by clicks, orders, payments."""
    return top_categories_by(loaded, "file_name", n)


def top_sessions_per_file(
    loaded: DataFrame, n_categories: int = TOP_CATEGORIES, n_sessions: int = TOP_SESSIONS
) -> DataFrame:
    """In each file's top categories, the sessions with most click lines on them."""
    top = top_categories_per_file(loaded, n_categories).select("file_name", "category_id")
    clicks = loaded.where(F.col("click_category_id") != -1).select(
        "file_name", F.col("click_category_id").cast("string").alias("category_id"), "session_id"
    )
    counts = (
        clicks.join(top, ["file_name", "category_id"], "left_semi")
        .groupBy("file_name", "category_id", "session_id")
        .agg(F.count("*").alias("click_count"))
    )
    ranked = rank_top(
        counts, n_sessions, [F.col("click_count").desc(), F.col("session_id").asc()], ["file_name", "category_id"]
    )
    return ranked.select("file_name", "category_id", "session_id", "click_count", "rank")


def page_conversion_per_file(loaded: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Single-hop conversion along ``path`` inside each file; sessions never span files.

    A file's lines are ordered by action_time text, then line number.
    """
    edges = path_edges(loaded.sparkSession, path)
    pages = sorted({int(p) for p in path})
    counts = count_transitions(loaded, ["file_name"], keys=["file_name", "session_id"], order=["action_time", "line_no"])
    visits = page_visits(loaded.where(F.col("page_id").isin(pages)), ["file_name"])
    out = step_conversion(counts, visits, edges, ["file_name"])
    return out.select("file_name", "from_page", "to_page", "transitions", "visits", "rate")


def repeated_files(lines: DataFrame) -> DataFrame:
    """Files whose content repeats a file landed earlier: file_name, original_file, lines.

    Each file gets an order-free fingerprint (line count and three sums of
    64-bit hashes of (line_no, line)), computed with partial aggregation, so
    no file is ever collected. Files with equal fingerprints form a group; its
    original is the earliest landed (then smallest name). Each other member is
    then checked line by line against the original only: equal line count and
    every line_no with equal text. Work stays linear in the number of copies.
    """
    h1 = F.xxhash64("line_no", "line")
    h2 = F.xxhash64("line", "line_no")
    h3 = F.xxhash64(F.concat(F.col("line_no").cast("string"), F.lit("\t"), F.col("line")))
    prints = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
        F.sum(h3.cast("decimal(38,0)")).alias("h3"),
        F.min("landed_at").alias("landed_at"),
    )
    key = ["lines", "h1", "h2", "h3"]
    originals = prints.groupBy(*key).agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original_file"),
        F.count("*").alias("members"),
    )
    candidates = (
        prints.join(originals.where(F.col("members") > 1), key)
        .where(F.col("file_name") != F.col("original_file"))
        .select("file_name", "original_file", "lines")
    )
    copy_lines = lines.select("file_name", "line_no", F.col("line").alias("copy_line")).join(
        candidates.select("file_name", "original_file"), "file_name"
    )
    # Only originals are compared with, so the lines of other files stay out of the join.
    orig_lines = lines.select(
        F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("orig_line")
    ).join(candidates.select("original_file").distinct(), "original_file", "left_semi")
    matched = (
        copy_lines.join(orig_lines, ["original_file", "line_no"], "left")
        .groupBy("file_name", "original_file")
        .agg(F.count_if(F.col("orig_line").isNull() | (F.col("orig_line") != F.col("copy_line"))).alias("diff"))
    )
    return (
        candidates.join(matched.where(F.col("diff") == 0), ["file_name", "original_file"])
        .select("file_name", "original_file", "lines")
    )


def landed_file_latency(lines: DataFrame) -> DataFrame:
    """Minutes from a file's last readable action to its landing, summarised per landing day (UTC)."""
    files = parse_lines(lines, keep=("file_name", "landed_at")).groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"), F.max(event_time()).alias("last_action")
    )
    minutes = (F.unix_micros("landed_at") - F.unix_micros("last_action")) / 60_000_000
    day = F.date_format(F.to_utc_timestamp("landed_at", F.current_timezone()), "yyyy-MM-dd")
    latest_first = F.when(F.col("minutes").isNotNull(), F.struct(-F.col("minutes"), "file_name"))
    return files.select("file_name", day.alias("landing_date"), minutes.alias("minutes")).groupBy("landing_date").agg(
        F.count("*").alias("files"),
        F.count("minutes").alias("timed_files"),
        F.percentile("minutes", 0.5).alias("median_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.min_by("file_name", latest_first).alias("latest_file"),
    )
