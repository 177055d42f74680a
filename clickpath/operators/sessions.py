"""Sessions: who clicked the top categories most, and per-session summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.functions.actions import action_type, click_category, has_click
from clickpath.operators.categories import rank_top, top_categories
from clickpath.operators.sequence import sequence_rows
from clickpath.schema import TOP_CATEGORIES, TOP_SESSIONS

SESSION_ORDER = ["action_time", "seq"]


def click_actions(actions: DataFrame) -> DataFrame:
    """Click rows as (category_id, session_id); a row with a click and an order is a click."""
    return actions.where(has_click()).select(click_category().alias("category_id"), "session_id")


def clicks_in_categories(clicks: DataFrame, categories: DataFrame) -> DataFrame:
    """Clicks on one of ``categories`` (at most the top-n list, so it is broadcast)."""
    return clicks.join(F.broadcast(categories.select("category_id")), "category_id", "left_semi")


def session_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (category_id, session_id); two key columns, so 'a_b' stays one session."""
    return clicks.groupBy("category_id", "session_id").agg(F.count("*").alias("click_count"))


def rank_sessions(counts: DataFrame, n: int = TOP_SESSIONS) -> DataFrame:
    """At most ``n`` sessions per category, by clicks descending then session id.

    ``row_number`` never gives shared ranks, so a tie at the cut keeps exactly ``n``.
    """
    ranked = rank_top(counts, n, [F.col("click_count").desc(), F.col("session_id").asc()], ["category_id"])
    return ranked.select("category_id", "session_id", "click_count", "rank")


def top_sessions_per_category(
    actions: DataFrame, n_categories: int = TOP_CATEGORIES, n_sessions: int = TOP_SESSIONS
) -> DataFrame:
    """In each of the top categories, the sessions that clicked it most.

    The top categories come from the full three-count ranking, but sessions are
    scored on clicks only; a top category without clicks gives no row. The
    top-category table has at most ``n_categories`` rows, so it is broadcast
    into a semi join that drops other clicks before the count.
    """
    top = top_categories(actions, n_categories)
    clicks = clicks_in_categories(click_actions(actions), top)
    return rank_sessions(session_click_counts(clicks), n_sessions)


def top_sessions_every_category(actions: DataFrame, n_sessions: int = TOP_SESSIONS) -> DataFrame:
    """For every clicked category, its ``n_sessions`` most-clicking sessions."""
    return rank_sessions(session_click_counts(click_actions(actions)), n_sessions)


def nest_top_sessions(ranked: DataFrame) -> DataFrame:
    """One row per category with its ranked (session_id, click_count) list.

    The list of a category has at most the ranking's ``n`` entries, so the
    collect is bounded.
    """
    return ranked.groupBy("category_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "session_id", "click_count"))),
            lambda s: F.struct(s["session_id"].alias("session_id"), s["click_count"].alias("click_count")),
        ).alias("sessions")
    )


def session_length_histogram(actions: DataFrame) -> DataFrame:
    """How many sessions have each number of rows."""
    lengths = actions.groupBy("session_id").agg(F.count("*").alias("actions"))
    return lengths.groupBy("actions").agg(F.count("*").alias("sessions"))


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: size, action mix, pages, time span, entry and exit page.

    The entry and exit pages are the first and last rows in session order
    (action_time text, then seq), i.e. ``min_by``/``max_by`` over that order
    key, which aggregate partially per task instead of sorting a session.
    """
    kind = action_type()
    order_key = F.struct("action_time", "seq")
    return actions.groupBy("session_id").agg(
        F.count("*").alias("actions"),
        F.count_if(kind == "click").alias("clicks"),
        F.count_if(kind == "order").alias("orders"),
        F.count_if(kind == "pay").alias("pays"),
        F.count_distinct("page_id").alias("distinct_pages"),
        F.min("action_time").alias("first_action_time"),
        F.max("action_time").alias("last_action_time"),
        F.min_by("page_id", order_key).alias("entry_page"),
        F.max_by("page_id", order_key).alias("exit_page"),
    )


def session_entry_pages(actions: DataFrame) -> DataFrame:
    """Sessions per first page (first row by action_time text, then seq)."""
    firsts = actions.groupBy("session_id").agg(F.min_by("page_id", F.struct("action_time", "seq")).alias("page_id"))
    return firsts.groupBy("page_id").agg(F.count("*").alias("entries"))


def session_exit_pages(actions: DataFrame) -> DataFrame:
    """Sessions per last page, and the share of a page's rows that end a session."""
    lasts = actions.groupBy("session_id").agg(F.max_by("page_id", F.struct("action_time", "seq")).alias("page_id"))
    exits = lasts.groupBy("page_id").agg(F.count("*").alias("exits"))
    visits = actions.groupBy("page_id").agg(F.count("*").alias("visits"))
    return exits.join(visits, "page_id").select(
        "page_id", "exits", "visits", (F.col("exits") / F.col("visits")).alias("exit_rate")
    )


def session_page_sequences(actions: DataFrame) -> DataFrame:
    """Each session's pages in time order: (session_id, step, page_id), step 1..k."""
    seq = sequence_rows(actions, ["session_id"], SESSION_ORDER, keep=["page_id"])
    return seq.select("session_id", "step", "page_id")
