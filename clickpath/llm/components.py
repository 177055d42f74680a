"""Connected components of a graph given by its links, in Spark joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.session import shared_dir

# Every round at least halves the longest way to a component's smallest node.
MAX_ROUNDS = 60


def star_links(links: np.ndarray) -> np.ndarray:
    """Links with the same components: from each node to the smallest node it is connected with, if that is another."""
    nodes, place = np.unique(links, return_inverse=True)
    a, b = place.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        new = label.copy()
        least = np.minimum(label[a], label[b])
        for side in (a, b):
            np.minimum.at(new, label[side], least)
        while not (new[new] == new).all():
            new = new[new]
        if (new == label).all():
            moved = label != np.arange(len(nodes))
            return np.stack((nodes[moved], nodes[label[moved]]))
        label = new


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each node of (a, b) links can reach; columns node and root.

    Alternates two steps: every node links its larger neighbours, then its smaller ones, to
    the smallest node next to it. The links end as stars around the roots. A node
    with very many neighbours is only ever the key of a join, which Spark can split,
    and of a minimum, which is partly taken before the shuffle.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    for _ in range(MAX_ROUNDS):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("of"), F.least("of", "m").alias("m"))
        larger = links.join(least, links.b == least.of).select("a", F.col("m").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "of")
        smaller = larger.join(least, larger.a == least.of).select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = smaller.unionByName(least.select(F.col("of").alias("a"), F.col("m").alias("b"))).where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
    raise RuntimeError(f"components not settled after {MAX_ROUNDS} rounds")
