"""Products for each user, learned from what all users click, order and pay.

Users and products get vectors whose product tells how well they fit (matrix factorisation on implicit feedback, MLlib's ALS).
Products that a user clicked are left out while the best ones are sought, so only the products wanted are passed on, however
many the user clicked. Users and products meet in blocks, each pair of blocks in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.operators.categories import product_events, rank_top
from clickpath.session import shared_dir

# What an action says about a user's interest.
WEIGHTS = {"click": 1.0, "order": 3.0, "pay": 5.0}
# Users and products of a block, and users whose fits with all products of a block are held at once.
BLOCK = 16_384
USERS_AT_ONCE = 256


def numbered(values: DataFrame, column: str, number: str) -> DataFrame:
    """The distinct values with whole numbers from 0 on, as models need them; no task sees all values."""
    ranged = values.select(column).distinct().repartitionByRange(column).select(column, F.spark_partition_id().alias("_part")).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    starts = ranged.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return ranged.withColumn("_at", place).join(F.broadcast(starts), "_part").select(column, (F.col("_start") + F.col("_at")).cast("int").alias(number))


def user_tastes(actions: DataFrame) -> DataFrame:
    """(user_id, product_id, weight, clicked) for every product that a user clicked, ordered or paid."""
    weight = F.coalesce(*[F.when(F.col("action_type") == kind, F.lit(w)) for kind, w in WEIGHTS.items()])
    clicked = F.max(F.col("action_type") == "click").alias("clicked")
    return product_events(actions, keep=("user_id",)).groupBy("user_id", "product_id").agg(F.log1p(F.sum(weight)).alias("weight"), clicked)


def best_unclicked(users: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """The ``n`` products whose vectors fit each user's best, without the clicked ones: user, item, rating and rank.

    ``users`` has user, features and clicked (an array of items), ``items`` has item and features. Users and items are numbered
    from 0 on.
    """

    def numbers(column: pa.ChunkedArray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int32), *[c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]])

    def fit(some: pa.Table, products: pa.Table) -> pa.Table:
        products = products.sort_by("item")
        user, item = some.column("user").to_numpy(), products.column("item").to_numpy()
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        if len(user) and len(item):
            tastes, traits = (np.asarray(numbers(t.column("features")), np.float32).reshape(len(t), -1) for t in (some, products))
            clicked = numbers(some.column("clicked")).astype(np.int64)
            lengths = np.concatenate([c.value_lengths().to_numpy(zero_copy_only=False) for c in some.column("clicked").chunks])
            ends = np.append(0, np.cumsum(lengths))
            k = min(n, len(item))
            for a in range(0, len(user), USERS_AT_ONCE):
                b = min(a + USERS_AT_ONCE, len(user))
                fits = tastes[a:b] @ traits.T
                known = clicked[ends[a] : ends[b]]
                place = np.minimum(np.searchsorted(item, known), len(item) - 1)
                here = item[place] == known
                fits[np.repeat(np.arange(b - a), lengths[a:b])[here], place[here]] = -np.inf
                best = np.argpartition(fits, len(item) - k, axis=1)[:, len(item) - k :]
                rating = np.take_along_axis(fits, best, axis=1)
                row, at = np.nonzero(rating > -np.inf)
                found.append((user[a:b][row], item[best[row, at]], rating[row, at]))
        return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], ["user", "item", "rating"])

    user_block, item_block = (F.floor(F.col(c) / BLOCK).alias(f"{c}_block") for c in ("user", "item"))
    keys = ["user_block", "item_block"]
    every_user = users.select("user", "features", "clicked", user_block).join(F.broadcast(items.select(item_block).distinct()))
    every_item = items.select("item", "features", item_block).join(F.broadcast(users.select(user_block).distinct()))
    fits = every_user.groupBy(*keys).cogroup(every_item.groupBy(*keys)).applyInArrow(fit, "user int, item int, rating float")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("rating"), "item"))
    return fits.withColumn("rank", place).where(F.col("rank") <= n)


def recommend_products(actions: DataFrame, n: int = 10, rank: int = 16, alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """The ``n`` products that fit each user best among those the user has not clicked: user_id, rank, product_id, score.

    A user without any click, order or payment gets the products that most users chose, with a score of NULL. A user gets fewer
    than ``n`` products only if fewer are left.
    """
    shared_dir(actions.sparkSession)
    tastes = user_tastes(actions).checkpoint()
    known = tastes.join(numbered(tastes, "user_id", "user"), "user_id").join(numbered(tastes, "product_id", "item"), "product_id").checkpoint()
    popular = rank_top(known.groupBy("product_id").agg(F.count("*").alias("users")), n, [F.desc("users"), F.asc("product_id")])
    everyone = F.array(*[F.lit(r.product_id) for r in popular.orderBy("rank").collect()]).cast("array<string>")
    strangers = actions.select("user_id").distinct().join(known.select("user_id").distinct(), "user_id", "left_anti")
    out = strangers.select("user_id", F.posexplode(everyone).alias("rank", "product_id")).select("user_id", F.col("rank") + 1, "product_id", F.lit(None).cast("double"))
    if known.isEmpty():
        return out.toDF("user_id", "rank", "product_id", "score")

    als = ALS(userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=rank, alpha=alpha, regParam=0.1, maxIter=10, seed=seed)
    model = als.fit(known.select("user", "item", "weight"))
    clicks = known.groupBy("user", "user_id").agg(F.collect_list(F.when(F.col("clicked"), F.col("item"))).alias("clicked")).checkpoint()
    users = model.userFactors.withColumnRenamed("id", "user").join(clicks, "user")
    chosen = best_unclicked(users, model.itemFactors.withColumnRenamed("id", "item"), n)
    chosen = chosen.join(clicks.select("user", "user_id"), "user").join(known.select("item", "product_id").distinct(), "item")
    return out.union(chosen.select("user_id", "rank", "product_id", F.col("rating").cast("double"))).toDF("user_id", "rank", "product_id", "score")
