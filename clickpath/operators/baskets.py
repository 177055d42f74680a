"""Products that are ordered together: frequent sets of products and the rules they give.

Sets grow one product at a time. A set can only be frequent if the sets inside it are, so each step extends
only frequent ones, and a long order adds few rows. Equal baskets are counted once with their number.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import action_type, has_list, split_ids
from clickpath.session import shared_dir


def order_baskets(actions: DataFrame) -> DataFrame:
    """Each set of products that an order row holds, in code point order, and in how many ``baskets``.

    Rows that repeat exactly are one order.
    """
    orders = actions.where((action_type() == "order") & has_list("order_product_ids")).distinct()
    products = F.array_sort(F.array_distinct(split_ids("order_product_ids"))).alias("products")
    return orders.select(products).where(F.size("products") > 0).groupBy("products").agg(F.count("*").alias("baskets"))


def frequent_sets(baskets: DataFrame, least: int, max_size: int = 3) -> DataFrame:
    """Sets of up to ``max_size`` products that at least ``least`` baskets hold whole: products, baskets.

    ``baskets`` must give the same rows on every read, as a stored table does.
    """
    numbered = baskets.withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    # A set is its first products and its last one; sets that share the first ones are joined to larger sets.
    rows = numbered.select("basket", "baskets", F.array().cast("array<string>").alias("first"), F.explode("products").alias("last"))
    found = []
    for size in range(1, max_size + 1):
        counts = rows.groupBy("first", "last").agg(F.sum("baskets").alias("baskets")).where(F.col("baskets") >= least).checkpoint()
        found.append(counts.select(F.concat("first", F.array("last")).alias("products"), "baskets"))
        if size < max_size:
            kept = rows.join(counts.select("first", "last"), ["first", "last"], "left_semi")
            lasts = kept.groupBy("basket", "baskets", "first").agg(F.array_sort(F.collect_list("last")).alias("lasts"))
            each = lasts.select("*", F.posexplode("lasts").alias("at", "next"))
            later = F.slice("lasts", F.col("at") + 2, F.size("lasts"))
            rows = each.select("basket", "baskets", F.concat("first", F.array("next")).alias("first"), F.explode(later).alias("last"))
    return reduce(DataFrame.unionByName, found)


def order_product_rules(actions: DataFrame, min_baskets: int = 2, min_share: float = 0.0001, max_size: int = 3) -> DataFrame:
    """Rules 'who orders the antecedent also orders the consequent' from all frequent sets of two or more products.

    A set is frequent if at least ``min_baskets`` and at least ``min_share`` of all baskets hold it. ``lift`` above 1
    means more often than by chance.
    """
    shared_dir(actions.sparkSession)
    baskets = order_baskets(actions).checkpoint()
    total = baskets.agg(F.sum("baskets")).first()[0] or 0
    # As a fraction, since 0.0001 * 70000 is a little more than 7.
    least = max(min_baskets, math.ceil(Fraction(str(min_share)) * total))
    sets = frequent_sets(baskets, least, max_size)
    rules = sets.where(F.size("products") > 1).select("products", "baskets", F.explode("products").alias("consequent"))
    rules = rules.withColumn("_with", F.array_except("products", F.array("consequent"))).withColumn("_of", F.array("consequent"))
    held = sets.select(F.col("products").alias("_with"), F.col("baskets").alias("_with_baskets"))
    alone = sets.where(F.size("products") == 1).select(F.col("products").alias("_of"), F.col("baskets").alias("_of_baskets"))
    confidence = F.col("baskets") / F.col("_with_baskets")
    return rules.join(held, "_with").join(alone, "_of").select(
        F.array_join("_with", ",").alias("antecedent"),
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence / (F.col("_of_baskets") / F.lit(total))).alias("lift"),
    )
