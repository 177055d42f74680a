"""Text renderings of the three classic reports, one line per result row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def category_line() -> Column:
    """``CategoryCountInfo(<id>,<clicks>,<orders>,<payments>)``, id verbatim, no spaces."""
    return F.concat(
        F.lit("CategoryCountInfo("),
        F.col("category_id"),
        F.lit(","),
        F.col("click_count").cast("string"),
        F.lit(","),
        F.col("order_count").cast("string"),
        F.lit(","),
        F.col("pay_count").cast("string"),
        F.lit(")"),
    )


def session_list_line() -> Column:
    """``(<category>,List((<session>,<clicks>), ...))`` from a nested ``sessions`` list."""
    items = F.transform(
        F.col("sessions"),
        lambda s: F.concat(F.lit("("), s["session_id"], F.lit(","), s["click_count"].cast("string"), F.lit(")")),
    )
    return F.concat(F.lit("("), F.col("category_id"), F.lit(",List("), F.array_join(items, ", "), F.lit("))"))


def double_text(c) -> Column:
    """A double as the JVM prints it: shortest round-trip digits, 1.0E-4 style outside [1e-3, 1e7)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def conversion_line() -> Column:
    """``<from>-<to>=<rate>``."""
    return F.concat(
        F.col("from_page").cast("string"),
        F.lit("-"),
        F.col("to_page").cast("string"),
        F.lit("="),
        double_text("rate"),
    )
