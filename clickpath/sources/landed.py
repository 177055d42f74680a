"""Landed tab-separated action files: validate, parse by position, quarantine.

A landed line holds the 13 logged fields in file order, tab separated, with no
header and no quoting. It is valid when, after one trailing carriage return is
removed, it has at least 13 fields (later ones are ignored) and the five
integer fields are an optional sign and ASCII digits within the signed 64-bit
range. Text fields are kept verbatim: quotes, spaces and empty text stay, and
nothing becomes SQL NULL. A file loads only when every one of its lines is
valid; the parse is one projection plus an anti join with the failing files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpath.schema import LINE_FIELDS, NUMERIC_FIELDS

N_FIELDS = len(LINE_FIELDS)
_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_POSITION = {name: i for i, (name, _) in enumerate(LINE_FIELDS)}


def _numbers_in_place() -> str:
    """One pattern for a whole line: the integer fields hold integers, others anything."""
    number = "[+-]?[0-9]+"
    other = "[^\t]*"
    parts = [number if name in NUMERIC_FIELDS else other for name, _ in LINE_FIELDS]
    return "^" + "\t".join(parts) + "(\t[\\s\\S]*)?\\z"


_ENOUGH_FIELDS = "^([^\t]*\t){%d}" % (N_FIELDS - 1)
_NUMBERS_IN_PLACE = _numbers_in_place()


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _fields(line: Column) -> Column:
    return F.split(_clean(line), "\t", -1)


def _reason(line: Column) -> Column:
    """NULL for a valid line, else 'fields' (under 13 fields) or 'number'.

    The field count and the number formats are two regular expressions over
    the whole line, so the check stays cheap wherever the optimizer copies it
    (a filter on the reason is pushed into the scan). Only a line holding a
    run of 19 or more digits, which may overflow 64 bits, is split and cast.
    """
    clean = _clean(line)
    f = _fields(line)
    in_range = F.lit(True)
    for name in NUMERIC_FIELDS:
        in_range = in_range & F.get(f, _POSITION[name]).try_cast("long").isNotNull()
    return (
        F.when(~clean.rlike(_ENOUGH_FIELDS), F.lit("fields"))
        .when(~clean.rlike(_NUMBERS_IN_PLACE), F.lit("number"))
        .when(clean.rlike("[0-9]{19}") & ~in_range, F.lit("number"))
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``reason``: NULL when valid, else 'fields' or 'number'."""
    return lines.withColumn("reason", _reason(F.col("line")))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Valid lines typed by position, and ``reason`` for the others (fields NULL)."""
    checked = lines.select(*keep, _fields(F.col("line")).alias("_f"), _reason(F.col("line")).alias("reason"))
    valid = F.col("reason").isNull()
    typed = []
    for i, (name, _) in enumerate(LINE_FIELDS):
        raw = F.get(F.col("_f"), i)
        typed.append(F.when(valid, raw.try_cast("long") if name in NUMERIC_FIELDS else raw).alias(name))
    return checked.select(*keep, *typed, "reason")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with the reason it fails: file_name, line_no, line, reason."""
    return check_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files with at least one malformed line, and how many they have."""
    return (
        check_lines(lines)
        .groupBy("file_name")
        .agg(F.count_if(F.col("reason").isNotNull()).alias("malformed_lines"))
        .where(F.col("malformed_lines") > 0)
    )


def mend_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "landed_at")) -> DataFrame:
    """Lines with small faults mended: ``keep``, ``line``, ``reason`` (NULL if it is valid now) and ``repaired`` (it was not before).

    Blank lines and headers are dropped. In the integer fields, spaces around the number go, full-width digits become ASCII
    digits, and a final point with zeros goes. Nothing else is changed.
    """
    header = [name for name, _ in LINE_FIELDS]
    f = F.col("_f")
    wanted = ~_clean(F.col("line")).rlike(r"^ *\z") & (F.slice(f, 1, N_FIELDS) != F.array(*[F.lit(name) for name in header]))
    digits = "".join(chr(0xFF10 + i) for i in range(10))
    mended = [F.regexp_replace(F.translate(F.trim(F.get(f, i)), digits, "0123456789"), r"[.]0+\z", "") if name in NUMERIC_FIELDS else F.get(f, i) for i, name in enumerate(header)]
    # The carriage return stands for the one removed before; a second one is part of the last field.
    line = F.concat(F.array_join(F.concat(F.array(*mended), F.slice(f, N_FIELDS + 1, F.size(f))), "\t"), F.lit("\r"))
    rows = lines.withColumn("_f", _fields(F.col("line"))).where(wanted)
    rows = rows.select(*keep, F.when(F.size(f) >= N_FIELDS, line).otherwise(F.col("line")).alias("line"), _reason(F.col("line")).isNotNull().alias("repaired"))
    return check_lines(rows)


def typed_lines(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Lines that are known to be valid, typed by position."""
    f = _fields(F.col("line"))
    typed = [
        (F.get(f, i).try_cast("long") if name in NUMERIC_FIELDS else F.get(f, i)).alias(name)
        for i, (name, _) in enumerate(LINE_FIELDS)
    ]
    return lines.select(*keep, *typed)


def loadable_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "landed_at")) -> DataFrame:
    """Typed rows of every file whose lines all parse; other files give nothing.

    The failing files are found with one aggregate and removed with an anti
    join; Spark sizes that join at run time (broadcast when the set is small).
    """
    return typed_lines(lines.join(rejected_files(lines).select("file_name"), "file_name", "left_anti"), keep)


def read_log_lines(spark, path: str) -> DataFrame:
    """Raw tab-separated log files as landed lines: file_name, line_no, line, landed_at.

    ``spark.read.text`` splits large files into blocks read by separate tasks.
    A line's number is its position in its block plus the lines of the file's
    earlier blocks: the per-block line counts form a table with one row per
    block, whose running sum per file gives each block's offset. landed_at is
    the file's modification time.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_name", "_block").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    return raw.join(blocks, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
        "line",
        "landed_at",
    )


def parse_actions(lines: DataFrame) -> DataFrame:
    """Landed lines to the typed action table; a malformed line fails the job.

    This is the strict load of one log: any malformed line raises an error
    naming its file and line, whichever columns the caller reads, because the
    check sits in a filter that Catalyst cannot prune away. ``seq`` is
    (file_name, line_no), which orders rows as they stand in the files.
    """
    parsed = parse_lines(lines, keep=("file_name", "line_no"))
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("malformed line "), F.col("line_no").cast("string"), F.lit(" in "),
                F.col("file_name"), F.lit(": "), F.col("reason"),
            )
        ),
    ).otherwise(F.lit(True))
    return parsed.where(guard).select(
        *[name for name, _ in LINE_FIELDS], F.struct("file_name", "line_no").alias("seq")
    )
