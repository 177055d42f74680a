"""Find sessions that behave like crawlers, without examples of any.

Each session is described by how far it departs from a shopper of the same length: it buys less than chance allows, it is
active at more hours of the day, and over more hours in all. An isolation forest, fitted on a sample of sessions, tells how easily a
session can be cut off from the others; it is then applied to every session. Long shopping sessions stand out as well, but they
buy as often as others do, so a crawler is an outlier that does not buy.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import has_list

FEATURES = ["purchases_missing", "hours_of_day", "active_hours"]
# Sessions on which the forest is fitted; each tree takes some of them.
SAMPLE_SESSIONS = 20_000
TREES, TREE_SESSIONS = 100, 256
# Standard scores of isolation forests lie near 0.5 for ordinary rows and near 1 for outliers.
OUTLIER = 0.6
# Standard deviations by which purchases must fall short.
MISSING = 3.0


def session_departures(actions: DataFrame) -> DataFrame:
    """session_id, actions, purchases and the FEATURES of each session."""
    buys = (has_list("order_category_ids") | has_list("pay_category_ids")).cast("int")
    hours = actions.groupBy("session_id", F.substring("action_time", 1, 13).alias("hour")).agg(F.count("*").alias("n"), F.sum(buys).alias("buys"))
    sessions = hours.groupBy("session_id").agg(
        F.sum("n").alias("actions"),
        F.sum("buys").alias("purchases"),
        F.count_distinct(F.substring("hour", 12, 2)).cast("double").alias("hours_of_day"),
        F.log1p(F.count("*")).alias("active_hours"),
    )
    # The mean over sessions, so that one huge session does not set the standard.
    usual = F.col("actions") * F.lit(sessions.agg(F.avg(F.col("purchases") / F.col("actions"))).first()[0] or 0.0)
    return sessions.withColumn("purchases_missing", F.greatest(F.lit(0.0), (usual - F.col("purchases")) / F.sqrt(usual + 1)))


def usual_depth(n: float) -> float:
    """How deep a search in a random tree of n rows goes on average."""
    return 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_tree(rows: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    """Random cuts as (feature, threshold, left, right); a leaf has feature -1 and its depth as threshold."""
    nodes: list[tuple] = []

    def grow(part: np.ndarray, depth: int) -> int:
        at = len(nodes)
        nodes.append(())
        low, high = part.min(axis=0), part.max(axis=0)
        open_features = np.flatnonzero(high > low)
        if not len(open_features) or depth >= math.ceil(math.log2(max(2, len(rows)))):
            nodes[at] = (-1, depth + usual_depth(len(part)), at, at)
            return at
        feature = int(rng.choice(open_features))
        cut = rng.uniform(low[feature], high[feature])
        left = part[:, feature] <= cut
        nodes[at] = (feature, cut, grow(part[left], depth + 1), grow(part[~left], depth + 1))
        return at

    grow(rows, 0)
    return nodes


def outlier_scores(rows: np.ndarray, trees: list[list[tuple]], size: int) -> np.ndarray:
    """From 0 to 1: how early the trees' cuts isolate each row."""
    depth = np.zeros(len(rows))
    for nodes in trees:
        feature, cut, left, right = (np.array(x) for x in zip(*nodes, strict=True))
        at = np.zeros(len(rows), dtype=np.int64)
        while (feature[at] >= 0).any():
            value = rows[np.arange(len(rows)), np.maximum(feature[at], 0)]
            at = np.where(value <= cut[at], left[at], right[at])
        depth += cut[at]
    return 2.0 ** (-depth / len(trees) / max(usual_depth(size), 1.0))


def score_sessions(actions: DataFrame, sample: int = SAMPLE_SESSIONS, seed: int = 7) -> DataFrame:
    """Every session with its features, outlier_score and whether it is a crawler.

    The forest is fitted on the ``sample`` sessions whose ids hash lowest, so that reruns agree.
    """
    sessions = session_departures(actions)
    drawn = sessions.orderBy(F.xxhash64("session_id"), "session_id").limit(sample).select(*FEATURES).toArrow()
    known = np.stack([drawn.column(f).to_numpy() for f in FEATURES], axis=1)
    rng = np.random.default_rng(seed)
    size = min(TREE_SESSIONS, len(known))
    trees = [grow_tree(known[rng.choice(len(known), size, replace=False)], rng) for _ in range(TREES if size else 0)]

    def score(batches):
        for batch in batches:
            rows = np.stack([batch.column(f).to_numpy() for f in FEATURES], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(outlier_scores(rows, trees, size))], [*batch.schema.names, "outlier_score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in sessions.schema) + ", outlier_score double"
    crawler = (F.col("outlier_score") >= OUTLIER) & (F.col("purchases_missing") >= MISSING)
    return sessions.mapInArrow(score, schema).withColumn("crawler", crawler)


def crawler_sessions(actions: DataFrame) -> DataFrame:
    """The sessions that behave like crawlers, with what gives them away."""
    return score_sessions(actions).where("crawler").drop("crawler")
