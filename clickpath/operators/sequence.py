"""Ordering of rows inside groups: positions and next-row values, however large a group is.

Page flow needs, for every session, its rows in time order: the position of
each row and the page of the row after it. One window over a session would
send the whole session to one task, and a crawler's session may hold a large share
of the log. So each group is cut into pieces by a prefix of its first order column, such
as the date and hour of a time. Text order agrees with the order of prefixes,
so the pieces of a group follow each other:

1. Rows are dealt by piece, in one shuffle that all steps share, and ordered inside each piece.
2. Each piece is summed up by its number of rows and, if next values are wanted, its first row. A window over
   these summaries, one row for each piece, tells how many rows come before a
   piece and which row follows it.
3. Each row adds its piece's start to its position, and a piece's last row takes
   the next piece's first row as the one after it.

The plan is the same for every group and every size, and the result equals
``row_number()`` and ``lead()`` over ``Window.partitionBy(keys).orderBy(order)``.
Keys and order columns must not be NULL; rows equal in all order columns are
treated as interchangeable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters of ``yyyy-MM-dd HH``: a piece is one hour of a session.
HOUR_PREFIX = 13


def next_name(c: str) -> str:
    return f"next_{c}"


def sequence_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
    keep: Sequence[str] = (),
    prefix: int = HOUR_PREFIX,
) -> DataFrame:
    """Number the rows of each group in order and attach the next row's values.

    Returns ``keys + order + carry + keep`` plus ``step`` (1..k within the group),
    ``is_last`` (true on the group's final row) and ``next_<c>`` for every
    carried column (NULL on the final row). The first order column is text;
    groups are cut by its first ``prefix`` characters.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    cols = list(dict.fromkeys([*keys, *order, *carry, *keep]))
    piece = [*keys, "_piece"]
    inside = Window.partitionBy(*piece).orderBy(*order)
    cut = rows.select(*cols, F.substring(order[0], 1, prefix).alias("_piece"))
    # The join below implies this filter on its one side; with it on both, the shuffle is the same and done once.
    dealt = cut.where(" AND ".join(f"`{c}` IS NOT NULL" for c in piece)).repartition(*piece)
    local = dealt.withColumns({"_at": F.row_number().over(inside).cast("long")} | {next_name(c): F.lead(c).over(inside) for c in carry})

    following = Window.partitionBy(*keys).orderBy("_piece")
    before = following.rowsBetween(Window.unboundedPreceding, -1)
    # The least row in order is the first. Without next values, pieces are only counted, which needs no shuffle of rows.
    head = [F.min(F.struct(*order, *[F.col(c).alias(f"_{c}") for c in carry])).alias("_head")] if carry else []
    pieces = (dealt if carry else cut).groupBy(*piece).agg(F.count("*").alias("_size"), *head).select(
        *[F.col(c).alias(f"_key_{c}") for c in piece],
        "_size",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.lead(F.lit(True)).over(following).isNull().alias("_final"),
        *[F.lead(f"_head._{c}").over(following).alias(f"_head_{c}") for c in carry],
    )
    same = [F.col(c) == F.col(f"_key_{c}") for c in piece]
    at_end = F.col("_at") == F.col("_size")
    return local.join(pieces, same).select(
        *cols,
        (F.col("_before") + F.col("_at")).alias("step"),
        (at_end & F.col("_final")).alias("is_last"),
        *[F.when(at_end, F.col(f"_head_{c}")).otherwise(F.col(next_name(c))).alias(next_name(c)) for c in carry],
    )
