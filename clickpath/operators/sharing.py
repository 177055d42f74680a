"""A copy of the action log for others to analyse, without what would identify a user."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import has_search
from clickpath.operators.profile import search_term
from clickpath.schema import ACTION_COLUMNS
from clickpath.session import shared_dir

# Terms or cities that are sent to all workers; more are joined in a shuffle.
MAX_SENT = 100_000
# Rows that have nothing to look up are spread over this many keys.
SPREAD = 1_000


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as lowercase hex: equal for equal texts, and not to be worked out without the secret."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def _mark_common(rows: DataFrame, value: str, name: str, min_users: int) -> DataFrame:
    """Add ``name``: true where at least ``min_users`` distinct users have rows with this ``value``."""
    users = rows.where(F.col(value).isNotNull()).groupBy(value).agg(F.count_distinct("user_id").alias("users"))
    common = users.where(F.col("users") >= min_users).select(F.col(value).alias("_value"), F.lit(0).alias("_spread"), F.lit(True).alias(name)).checkpoint()
    if common.count() <= MAX_SENT:
        common = F.broadcast(common)
    spread = F.when(F.col(value).isNull(), F.pmod(F.xxhash64("seq"), F.lit(SPREAD)).cast("int") + 1).otherwise(0)
    keyed = rows.withColumn("_at", spread).withColumn("_key", F.coalesce(value, F.lit("")))
    joined = keyed.join(common, (F.col("_key") == F.col("_value")) & (F.col("_at") == F.col("_spread")), "left")
    return joined.withColumn(name, F.coalesce(name, F.lit(False))).drop("_at", "_key", "_value", "_spread")


def shareable_actions(actions: DataFrame, secret: bytes, min_users: int = 10) -> DataFrame:
    """The log with keys in place of user and session ids; search terms and cities of fewer than ``min_users`` users are hidden.

    A hidden keyword becomes '*' and a hidden city NULL. The same ``secret`` gives the same keys in every copy. It is part of the
    query plan, so plans and event logs of this job must be kept as safe as the secret.
    """
    shared_dir(actions.sparkSession)
    rows = actions.select(*ACTION_COLUMNS, F.when(has_search(), search_term()).alias("_term"), F.col("city_id").cast("string").alias("_city"))
    rows = _mark_common(_mark_common(rows, "_term", "_known_term", min_users), "_city", "_known_city", min_users)
    replaced = {
        "user_id": keyed_hash(F.concat(F.lit("user "), F.col("user_id").cast("string")), secret).alias("user_key"),
        "session_id": keyed_hash(F.concat(F.lit("session "), F.col("session_id")), secret).alias("session_key"),
        "search_keyword": F.when(F.col("_term").isNull() | F.col("_known_term"), F.col("search_keyword")).otherwise("*").alias("search_keyword"),
        "city_id": F.when(F.col("_known_city"), F.col("city_id")).alias("city_id"),
    }
    return rows.select(*[replaced.get(c, F.col(c)) for c in ACTION_COLUMNS])
