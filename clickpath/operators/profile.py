"""Profiles and summaries of the action log: columns, days, users, pages, terms.

All of these are grouped aggregates. Hot keys (the crawler's session and
user, the 'none' sentinels) are absorbed by Spark's partial aggregation, so no
task sees more than its own input split of a hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import action_type, click_category, has_click, has_search
from clickpath.operators.categories import category_events, rank_top
from clickpath.operators.pageflow import count_transitions
from clickpath.schema import ACTION_COLUMNS, NO_CLICK, NULL_TEXT

# Columns whose "none" value is the number -1, and those where it is the text 'null'.
NUMBER_SENTINEL_COLUMNS = ("click_category_id", "click_product_id")
TEXT_SENTINEL_COLUMNS = (
    "search_keyword",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def column_profile(actions: DataFrame) -> DataFrame:
    """Per column: total rows, SQL NULLs, sentinel values and distinct non-NULL values.

    The table is unpivoted to (column_name, value) and counted per value first,
    so every distinct count is an exact two-level aggregate with partial
    aggregation; integer columns are compared through their decimal text,
    which is one-to-one.
    """
    spark = actions.sparkSession
    cells = actions.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in ACTION_COLUMNS
                ]
            )
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    sentinel = (F.col("column_name").isin(*NUMBER_SENTINEL_COLUMNS) & (F.col("value") == str(NO_CLICK))) | (
        F.col("column_name").isin(*TEXT_SENTINEL_COLUMNS) & (F.col("value") == NULL_TEXT)
    )
    per_column = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(sentinel, F.col("n"))).alias("sentinel_count"),
        F.count("value").alias("distinct_count"),
    )
    names = spark.createDataFrame([(c,) for c in ACTION_COLUMNS], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("total_rows", "null_count", "sentinel_count", "distinct_count")],
    )


def daily_activity(actions: DataFrame) -> DataFrame:
    """Per logged day: rows, distinct sessions and users, rows by type, searches."""
    kind = action_type()
    return actions.groupBy("date").agg(
        F.count("*").alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "order").alias("orders"),
        F.count_if(kind == "pay").alias("pays"),
        F.count_if(has_search()).alias("searches"),
    )


def user_activity(actions: DataFrame) -> DataFrame:
    """Per user: distinct sessions, rows, rows by type, first and last logged day."""
    kind = action_type()
    return actions.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count("*").alias("actions"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "order").alias("orders"),
        F.count_if(kind == "pay").alias("pays"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def page_action_mix(actions: DataFrame) -> DataFrame:
    """Per page: rows that are views, searches, clicks, orders and payments."""
    kind = action_type()
    untyped = kind.isNull()
    return actions.groupBy("page_id").agg(
        F.count_if(untyped & ~has_search()).alias("views"),
        F.count_if(untyped & has_search()).alias("searches"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "order").alias("orders"),
        F.count_if(kind == "pay").alias("pays"),
    )


def late_actions(actions: DataFrame) -> DataFrame:
    """Rows whose logged day differs from the day in their action time (as text)."""
    return actions.where(F.col("date") != F.substring("action_time", 1, 10)).select("seq", "date", "action_time")


def search_term():
    """The search keyword trimmed, with single inner spaces, in lower case character by character.

    ``lower`` would turn a capital sigma at the end of a word into another letter than elsewhere, and a
    dotted capital I into two characters, so these two are replaced first.
    """
    spaced = F.regexp_replace(F.trim(F.col("search_keyword")), " +", " ")
    return F.lower(F.translate(spaced, "\u0130\u03a3", "i\u03c3"))


def search_terms(actions: DataFrame) -> DataFrame:
    """(session_id, keyword) per search: trimmed, inner spaces collapsed, lower case.

    Terms left empty are dropped.
    """
    term = search_term()
    return (
        actions.where(has_search())
        .select("session_id", term.alias("keyword"))
        .where(F.col("keyword") != "")
    )


def top_search_keywords(actions: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` terms with most searches (ties by term), with distinct sessions."""
    counts = search_terms(actions).groupBy("keyword").agg(
        F.count("*").alias("searches"), F.count_distinct("session_id").alias("sessions")
    )
    ranked = rank_top(counts, n, [F.col("searches").desc(), F.col("keyword").asc()])
    return ranked.select("rank", "keyword", "searches", "sessions")


def category_session_funnel(actions: DataFrame) -> DataFrame:
    """Per category: distinct sessions with a click, an order, a payment, and all three."""
    events = category_events(actions, keep=["session_id"]).distinct()
    t = F.col("action_type")
    per_session = events.groupBy("category_id", "session_id").agg(
        F.max((t == "click").cast("int")).alias("c"),
        F.max((t == "order").cast("int")).alias("o"),
        F.max((t == "pay").cast("int")).alias("p"),
    )
    return per_session.groupBy("category_id").agg(
        F.count_if(F.col("c") == 1).alias("clicked_sessions"),
        F.count_if(F.col("o") == 1).alias("ordered_sessions"),
        F.count_if(F.col("p") == 1).alias("paid_sessions"),
        F.count_if((F.col("c") + F.col("o") + F.col("p")) == 3).alias("all_three_sessions"),
    )


def clicked_categories(actions: DataFrame) -> DataFrame:
    """Distinct (session_id, category_id) of click rows."""
    return actions.where(has_click()).select("session_id", click_category().alias("category_id")).distinct()


def category_co_clicks(actions: DataFrame, cell: int = 64) -> DataFrame:
    """For each pair a < b of categories, the distinct sessions that clicked both.

    Sessions are first reduced to their distinct clicked categories, so a
    session with millions of rows still has at most C categories. Pairs are
    formed by a self join on the session; a session with k > ``cell``
    categories is split into a grid: its categories fall into m = ceil(k/cell)
    buckets, each row is repeated once per partner bucket, and the join key is
    (session, left bucket, right bucket). Every pair meets exactly once, and no
    join key holds more than ``cell`` categories per side, however many
    categories one session clicked.
    """
    pairs = clicked_categories(actions)
    sizes = pairs.groupBy("session_id").agg(F.count("*").alias("k"))
    m = F.greatest(F.lit(1), F.ceil(F.col("k") / F.lit(cell))).cast("int")
    gridded = pairs.join(sizes, "session_id").select(
        "session_id",
        "category_id",
        m.alias("m"),
        F.pmod(F.xxhash64("category_id"), m).cast("int").alias("bucket"),
    )
    partners = F.explode(F.sequence(F.lit(0), F.col("m") - 1))
    left = gridded.select(
        "session_id", F.col("category_id").alias("category_a"), F.col("bucket").alias("i"), partners.alias("j")
    )
    right = gridded.select(
        "session_id", F.col("category_id").alias("category_b"), partners.alias("i"), F.col("bucket").alias("j")
    )
    joined = left.join(right, ["session_id", "i", "j"]).where(F.col("category_a") < F.col("category_b"))
    return joined.groupBy("category_a", "category_b").agg(F.count("*").alias("sessions"))


def category_recommendations(actions: DataFrame, n: int = 5) -> DataFrame:
    """Per clicked category, the ``n`` categories most often clicked in the same sessions."""
    co = category_co_clicks(actions)
    both = co.select(
        F.col("category_a").alias("category_id"), F.col("category_b").alias("recommended_id"), "sessions"
    ).unionByName(
        co.select(F.col("category_b").alias("category_id"), F.col("category_a").alias("recommended_id"), "sessions")
    )
    ranked = rank_top(both, n, [F.col("sessions").desc(), F.col("recommended_id").asc()], ["category_id"])
    return ranked.select("category_id", "recommended_id", "sessions", "rank")


def next_page_model(actions: DataFrame) -> DataFrame:
    """Per page with outgoing transitions: the likeliest next page and its probability.

    Ties go to the smallest next page; the probability is over transitions
    leaving the page, not over its visits.
    """
    counts = count_transitions(actions)
    best = F.max_by("to_page", F.struct(F.col("transitions"), (-F.col("to_page")).alias("neg")))
    out = counts.groupBy("from_page").agg(
        best.alias("next_page"), F.max("transitions").alias("top"), F.sum("transitions").alias("total")
    )
    return out.select("from_page", "next_page", (F.col("top") / F.col("total")).alias("probability"))


def category_pair_lift(actions: DataFrame) -> DataFrame:
    """Co-click lift of category pairs: how much more often two categories share sessions than chance.

    lift = sessions(a, b) * S / (sessions(a) * sessions(b)), with S the
    sessions that clicked any category and sessions(x) those that clicked x.
    Pairs come from ``category_co_clicks``; the per-category counts are one
    grouped count and S a scalar subquery.
    """
    clicked = clicked_categories(actions)
    per_category = clicked.groupBy("category_id").agg(F.count("*").alias("n"))
    total = clicked.select(F.count_distinct("session_id")).scalar()
    pairs = category_co_clicks(actions)
    a = per_category.select(F.col("category_id").alias("category_a"), F.col("n").alias("sessions_a"))
    b = per_category.select(F.col("category_id").alias("category_b"), F.col("n").alias("sessions_b"))
    return (
        pairs.join(a, "category_a")
        .join(b, "category_b")
        .select(
            "category_a",
            "category_b",
            "sessions",
            "sessions_a",
            "sessions_b",
            (F.col("sessions") * total / (F.col("sessions_a") * F.col("sessions_b"))).alias("lift"),
        )
    )
