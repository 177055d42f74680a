"""Render chosen and rejected conversations for preference training, in Spark SQL only.

Both sides of a pair usually start with the same turns. These are rendered once, as the
prompt; each side's other turns are its completion. Only what the assistant says in a
completion is to be learned, so every completion comes with the spans to train on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _side(name: str) -> Column:
    """The ordered turns of one side."""
    turn = F.struct("_at", "_role", "_text")
    return F.transform(F.array_sort(F.collect_list(F.when(F.col("_side") == name, turn))), lambda t: F.struct(t["_role"].alias("role"), t["_text"].alias("text")))


def _rendered(turns: Column) -> Column:
    """One text for all turns."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(TURN_START), t["role"], F.lit("\n"), t["text"], F.lit(TURN_END + "\n"))), "")


def _trained(turns: Column) -> Column:
    """Character spans of the assistant's words and the mark that ends them, within the rendered turns."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(done, t):
        start = done["at"] + len(TURN_START) + F.length(t["role"]) + 1
        end = start + F.length(t["text"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(t["role"] == "assistant", F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, empty, add, lambda done: done["spans"])


def format_preferences(turns: DataFrame, pair: str = "pair_id") -> DataFrame:
    """One row for each pair: prompt, chosen, rejected and the spans to train on.

    ``turns`` has the pair's key, side ('chosen' or 'rejected'), turn (its place),
    role and text. The prompt is the longest run of first turns that agree in role and
    text; chosen and rejected are the rendered turns after it; chosen_train and
    rejected_train are arrays of (start, end), in characters of these.

    Repeated rows count once. Turns with a null place come last; turns that share a place go by
    role, then text. A null role is taken as 'user' and a null text as empty. Marks of the format
    inside a text are broken up with a space, so that no text can end its own turn. A side without
    turns is empty. Rows with another side, or without one, are left out. Null
    keys form one pair.
    """
    safe = F.replace(F.coalesce(F.col("text"), F.lit("")), F.lit("<|"), F.lit("< |"))
    rows = turns.where(F.col("side").isin("chosen", "rejected")).select(
        F.col(pair),
        F.col("side").alias("_side"),
        F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias("_at"),
        F.coalesce(F.col("role"), F.lit("user")).alias("_role"),
        safe.alias("_text"),
    )
    both = rows.distinct().groupBy(pair).agg(_side("chosen").alias("_chosen"), _side("rejected").alias("_rejected"))
    agree = F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b) & a.isNotNull())
    both = both.withColumn("_same", F.array_position(agree, F.lit(False)))
    both = both.withColumn("_same", F.when(F.col("_same") > 0, F.col("_same") - 1).otherwise(F.size("_chosen")).cast("int"))
    rest = lambda side: F.slice(side, F.col("_same") + 1, F.greatest(F.size(side) - F.col("_same"), F.lit(0)))
    both = both.select(pair, F.slice("_chosen", F.lit(1), F.col("_same")).alias("_prompt"), rest("_chosen").alias("_chosen"), rest("_rejected").alias("_rejected"))
    return both.select(
        pair,
        F.size("_prompt").alias("prompt_turns"),
        _rendered(F.col("_prompt")).alias("prompt"),
        _rendered(F.col("_chosen")).alias("chosen"),
        _trained(F.col("_chosen")).alias("chosen_train"),
        _rendered(F.col("_rejected")).alias("rejected"),
        _trained(F.col("_rejected")).alias("rejected_train"),
    )
