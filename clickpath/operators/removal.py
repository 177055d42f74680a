"""How much payment depends on each page: removal effects in the chain of observed moves.

Visitors are taken to move from page to page with the observed chances until they pay or leave. If everyone who reaches page p left
instead, the payments lost would be those of the visitors who reach p. Each of them is on p a last time before
paying, so the share lost is

    rows on p * (chance to go on from p to payment without coming back to p) / sessions that pay.

The chance is found by following the visitors of all pages along the edges at once, until nearly all have paid, left or come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import action_type
from clickpath.operators.pageflow import count_transitions, page_visits
from clickpath.session import shared_dir

# Steps between two looks at how many are still on their way.
STEPS = 5
# Edges that are sent to all workers, some 50 MB at most; more are joined in a shuffle.
MAX_SENT = 1_000_000
# Where payment leads, beside the pages' ids as text.
PAID = "paid"


def walks_to_payment(actions: DataFrame) -> DataFrame:
    """Each session's rows up to its first payment: session_id, action_time, seq, page_id, pays (on that payment), paying (session).

    A repeated copy of the first payment comes after it and is cut.
    """
    place = F.struct("action_time", "seq")
    rows = actions.select("session_id", place.alias("place"), "page_id")
    first = actions.where(action_type() == "pay").groupBy("session_id").agg(F.min(F.struct(place.alias("place"), "page_id")).alias("pay"))
    before = rows.join(first, "session_id", "left").where("pay IS NULL OR place < pay.place")
    before = before.select("session_id", "place.*", "page_id", F.lit(False).alias("pays"), F.col("pay").isNotNull().alias("paying"))
    return before.unionByName(first.select("session_id", "pay.place.*", "pay.page_id", F.lit(True).alias("pays"), F.lit(True).alias("paying")))


def _reaching_payment(moves: DataFrame, shares: DataFrame, tol: float, max_rounds: int) -> DataFrame:
    """What of the ``amount`` that leaves ``origin`` for ``page`` is paid without coming back: origin, paid.

    Steps stop when what is still moving can't change any result by ``tol``.
    """
    if shares.count() <= MAX_SENT:
        shares = F.broadcast(shares)
    # Visitors are kept together by origin, so that steps along edges known to all workers need no shuffle.
    state = moves.repartition(moves.sparkSession.sparkContext.defaultParallelism, "origin")
    for _ in range(max_rounds):
        for _ in range(STEPS):
            moved = state.join(shares, F.col("page") == F.col("start")).where("end <> origin")
            state = moved.groupBy("origin", F.col("end").alias("page")).agg(F.sum(F.col("amount") * F.col("share")).alias("amount"))
        state = state.checkpoint()
        moving = state.where(F.col("page") != PAID).groupBy("origin").agg(F.sum("amount").alias("amount"))
        if (moving.agg(F.max("amount")).first()[0] or 0.0) < tol:
            return state.where(F.col("page") == PAID).select("origin", F.col("amount").alias("paid"))
    raise RuntimeError(f"visitors still on their way after {max_rounds * STEPS} steps")


def page_removal_effects(actions: DataFrame, tol: float = 1e-10, max_rounds: int = 1000) -> DataFrame:
    """Per page, the sessions that pay after seeing it and the share of payments lost without it (NULL if nobody pays)."""
    shared_dir(actions.sparkSession)
    walks = walks_to_payment(actions).checkpoint()
    seen = walks.where("paying").groupBy("page_id", "session_id").agg(F.lit(1).alias("n")).groupBy("page_id").agg(F.count("*").alias("paying_sessions"))
    visits = page_visits(walks)
    pages = visits.join(seen, "page_id", "left").select("page_id", F.coalesce("paying_sessions", F.lit(0)).cast("long").alias("paying_sessions"))
    paying = walks.where("pays").count()
    if not paying:
        return pages.withColumn("removal_effect", F.lit(None).cast("double"))
    onward = count_transitions(walks).select("from_page", F.col("to_page").cast("string").alias("end"), "transitions")
    last = walks.where("pays").groupBy(F.col("page_id").alias("from_page")).agg(F.count("*").alias("transitions"))
    moves = onward.unionByName(last.withColumn("end", F.lit(PAID))).join(visits, F.col("from_page") == F.col("page_id"))
    moves = moves.select(F.col("page_id").cast("string").alias("start"), "end", "transitions", "visits").checkpoint()
    # Who has paid stays there.
    stay = actions.sparkSession.createDataFrame([(PAID, PAID, 1.0)], "start string, end string, share double")
    shares = moves.select("start", "end", (F.col("transitions") / F.col("visits")).alias("share")).unionByName(stay).checkpoint()
    leaving = moves.where("end <> start").select(F.col("start").alias("origin"), F.col("end").alias("page"), (F.col("transitions") / F.lit(paying)).alias("amount"))
    lost = _reaching_payment(leaving, shares, tol, max_rounds)
    effect = F.least(F.coalesce("paid", F.lit(0.0)), F.lit(1.0)).alias("removal_effect")
    return pages.join(lost, F.col("page_id").cast("string") == F.col("origin"), "left").select("page_id", "paying_sessions", effect)
