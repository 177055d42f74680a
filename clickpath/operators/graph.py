"""Link analysis of the page graph: PageRank and hubs/authorities (HITS).

The graph is the table of observed transitions: nodes are pages, each
(from_page, to_page) pair is a directed edge weighted by its count. Both
scores are limits of repeated steps along the edges. A step joins one score for each page
with the edges and adds up what reaches each page, so its work follows the number of
observed edges. Several steps run in one job before the scores are compared. Scores
that do not settle raise an error. Edges without a page at either end are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.session import shared_dir

DAMPING = 0.85
# Steps between two comparisons of the scores.
STEPS = 5
# Scores below this part of the largest one are taken as 0: they belong to pages
# that the strongest group of pages does not reach, and shrink for ever.
NOTHING = 1e-30


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Distinct pages at either end of an edge."""
    return (
        edges.select(F.col("from_page").alias("page_id"))
        .union(edges.select(F.col("to_page").alias("page_id")))
        .distinct()
    )


def _along(edges: DataFrame, scores: DataFrame) -> DataFrame:
    """What reaches the end of the edges (start, end, share) from (page, score) at their start."""
    reached = edges.join(scores, F.col("start") == F.col("page"))
    return reached.groupBy(F.col("end").alias("page")).agg(F.sum(F.col("share") * F.col("score")).alias("score"))


def _settled(start: DataFrame, step, tol: float, max_rounds: int) -> DataFrame:
    """Apply ``step`` to (page, score) until ``STEPS`` more change no score by ``tol`` of it; the largest score is 1."""
    scores = start
    for _ in range(max_rounds):
        later = scores
        for _ in range(STEPS):
            later = step(later)
        both = later.join(scores.withColumnRenamed("score", "old"), "page").checkpoint()
        top = both.agg(F.max("score")).first()[0] or 1.0
        part = F.col("score") / F.lit(top)
        both = both.withColumn("score", F.when(part > NOTHING, part).otherwise(0.0))
        change = F.abs(F.col("score") - F.col("old")) / F.when(F.col("score") > 0, F.col("score")).otherwise(1.0)
        scores = both.select("page", "score")
        if (both.agg(F.max(change)).first()[0] or 0.0) < tol:
            return scores
    raise RuntimeError(f"page scores not settled after {max_rounds * STEPS} steps")


def _shares(scores: DataFrame, name: str) -> DataFrame:
    """The scores as parts of their sum."""
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select(F.col("page").alias("page_id"), (F.col("score") / F.lit(total)).alias(name))


def _edge(start: Column, end: Column, share: Column) -> list[Column]:
    return [start.alias("start"), end.alias("end"), share.cast("double").alias("share")]


def page_rank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-10, max_rounds: int = 100) -> DataFrame:
    """PageRank of weighted edges (from_page, to_page, transitions).

    A visitor follows an edge with probability ``damping`` and otherwise, or where no edge leaves,
    goes to any page. Those jumps pass through one more node, which leads to every
    page alike, so that a step is the same sum along edges for all parts of the score.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("from_page IS NOT NULL AND to_page IS NOT NULL").select("from_page", "to_page", "transitions")
    out = edges.groupBy("from_page").agg(F.sum("transitions").alias("out"))
    nodes = graph_nodes(edges).join(out.withColumnRenamed("from_page", "page_id"), "page_id", "left").checkpoint()
    n = nodes.count()
    anywhere = F.struct(F.lit(True).alias("jump"), F.lit(0).cast("long").alias("id"))

    def page(column: str) -> Column:
        return F.struct(F.lit(False).alias("jump"), F.col(column).alias("id"))

    steps = (
        edges.join(out, "from_page").select(_edge(page("from_page"), page("to_page"), damping * F.col("transitions") / F.col("out")))
        .unionByName(nodes.select(_edge(page("page_id"), anywhere, F.when(F.col("out") > 0, 1 - damping).otherwise(1.0))))
        .unionByName(nodes.select(_edge(anywhere, page("page_id"), F.lit(1.0 / max(n, 1)))))
        .checkpoint()
    )
    start = steps.select(F.col("start").alias("page")).distinct().withColumn("score", F.lit(1.0))
    scores = _settled(start, lambda s: _along(steps, s), tol, max_rounds)
    return _shares(scores.where("NOT page.jump").select("page.id", "score").withColumnRenamed("id", "page"), "score")


def hubs_authorities(edges: DataFrame, tol: float = 1e-10, max_rounds: int = 100) -> DataFrame:
    """HITS scores of weighted edges: authority = A^T hub, hub = A authority.

    Both vectors are scaled to sum to 1; the limits are the principal eigenvectors
    of A^T A (authority) and A A^T (hub). Pages without incoming (outgoing) edges
    have authority (hub) exactly 0.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("from_page IS NOT NULL AND to_page IS NOT NULL").select("from_page", "to_page", "transitions").checkpoint()
    # Parts of the largest count keep the scores in range over a round of steps.
    weight = F.col("transitions") / F.lit(float(edges.agg(F.max("transitions")).first()[0] or 1))
    forth = edges.select(_edge(F.col("from_page"), F.col("to_page"), weight)).checkpoint()
    back = edges.select(_edge(F.col("to_page"), F.col("from_page"), weight)).checkpoint()
    start = back.select(F.col("start").alias("page")).distinct().withColumn("score", F.lit(1.0))
    scores = _settled(start, lambda s: _along(forth, _along(back, s)), tol, max_rounds)
    hub, authority = _shares(_along(back, scores), "hub"), _shares(scores, "authority")
    return (
        graph_nodes(edges)
        .join(hub, "page_id", "left")
        .join(authority, "page_id", "left")
        .select("page_id", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))
    )
