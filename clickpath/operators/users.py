"""What users do over all their sessions: coming back, paying for orders, and the clicks before payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.actions import action_type, has_list, split_ids
from clickpath.operators.categories import category_events, product_events
from clickpath.operators.sequence import HOUR_PREFIX
from clickpath.session import shared_dir


def user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on ``first_date``, how many are back on each later ``date``, and their share."""
    days = actions.select("user_id", "date").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    counts = days.withColumn("first_date", first).groupBy("first_date", "date").agg(F.count("*").alias("users"))
    # Every user is there on the first day, so its count is the size of the cohort.
    cohort = F.max(F.when(F.col("date") == F.col("first_date"), F.col("users"))).over(Window.partitionBy("first_date"))
    return counts.select("first_date", "date", "users", (F.col("users") / cohort).alias("share"))


def unpaid_orders(actions: DataFrame) -> DataFrame:
    """Products that a user ordered and has not paid for since, in any session, with the latest order's time.

    Only the latest order and the latest payment of a user and product matter, so the
    rows are reduced to two maxima before the shuffle.
    """
    at = F.struct("action_time", "seq")
    latest = (
        product_events(actions, keep=("user_id", "action_time", "seq"))
        .where(F.col("action_type").isin("order", "pay"))
        .groupBy("user_id", "product_id")
        .agg(
            F.max(F.when(F.col("action_type") == "order", at)).alias("ordered"),
            F.max(F.when(F.col("action_type") == "pay", at)).alias("paid"),
        )
    )
    open_orders = latest.where(F.col("ordered").isNotNull() & (F.col("paid").isNull() | (F.col("paid") <= F.col("ordered"))))
    return open_orders.select("user_id", "product_id", F.col("ordered.action_time").alias("last_order_time"))


def last_click_attribution(actions: DataFrame, prefix: int = HOUR_PREFIX) -> DataFrame:
    """Payments credited to the page where their user last clicked the paid category, and the users behind them.

    The click must come strictly before the payment by (action_time, seq); payments without one are
    credited to a NULL page. A user's events are cut into pieces by a prefix of their time, so that a very busy
    user is no single task: the last click is looked up inside the piece, then among the last
    clicks of the pieces before it.
    """
    events = (
        category_events(actions, keep=("user_id", "page_id", "action_time", "seq"))
        .where(F.col("action_type").isin("click", "pay"))
        .withColumn("_piece", F.substring("action_time", 1, prefix))
        .withColumn("_click", F.when(F.col("action_type") == "click", F.struct("page_id")))
    )
    group = ["user_id", "category_id"]
    # At equal times and offsets payments sort first, so they never see a click of the same place.
    inside = Window.partitionBy(*group, "_piece").orderBy("action_time", "seq", F.col("_click").isNotNull())
    before = Window.partitionBy(*group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (
        events.groupBy(*group, "_piece")
        .agg(F.max(F.when(F.col("_click").isNotNull(), F.struct("action_time", "seq", "page_id"))).alias("_last"))
        .withColumn("_earlier", F.last("_last", ignorenulls=True).over(before))
        .select(*group, "_piece", F.col("_earlier.page_id").alias("_earlier_page"))
    )
    paid = events.withColumn("_seen", F.last("_click", ignorenulls=True).over(inside)).where(F.col("action_type") == "pay")
    page = F.when(F.col("_seen").isNotNull(), F.col("_seen.page_id")).otherwise(F.col("_earlier_page"))
    credited = paid.join(pieces, [*group, "_piece"]).select("user_id", page.alias("page_id"))
    by_user = credited.groupBy("page_id", "user_id").agg(F.count("*").alias("n"))
    return by_user.groupBy("page_id").agg(F.sum("n").alias("payments"), F.count("*").alias("users"))


def user_value_scores(actions: DataFrame, top: int = 5) -> DataFrame:
    """How recently, how often and how much each paying user paid, each with a score from 1 to ``top``.

    The score is 1 plus the whole part of ``top`` times the share of paying users with a lower value, so equal values score the same.
    Users are counted by value first; the running total goes over the distinct values, which are few.
    """
    items = F.when(has_list("pay_product_ids"), F.size(split_ids("pay_product_ids"))).otherwise(0)
    paid = actions.where(action_type() == "pay").groupBy("user_id")
    values = {"last_pay_date": "recency_score", "payments": "frequency_score", "paid_items": "volume_score"}
    shared_dir(actions.sparkSession)
    users = paid.agg(F.max("date").alias("last_pay_date"), F.count("*").alias("payments"), F.sum(items).alias("paid_items")).checkpoint()
    total, scored = users.count(), users
    for value, score in values.items():
        lower = F.sum("n").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
        part = F.floor(F.coalesce(lower, F.lit(0)) * top / F.lit(max(total, 1)))
        scores = users.groupBy(value).agg(F.count("*").alias("n")).select(value, (part + 1).alias(score))
        scored = scored.join(scores, value)
    return scored.select("user_id", *values, *values.values())
