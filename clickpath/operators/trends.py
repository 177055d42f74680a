"""Trends and funnels over the action log: day-over-day clicks, hourly load, ordered path funnels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.functions.actions import click_category, event_time, has_click, has_search
from clickpath.operators.pageflow import page_visits, path_actions, path_edges, path_transitions, step_conversion, transition_counts
from clickpath.operators.profile import search_term
from clickpath.operators.sequence import sequence_rows
from clickpath.schema import DEFAULT_PATH
from clickpath.session import shared_dir

_HOUR = r"^\d{4}-\d{2}-\d{2}[ T](\d{1,2}):"


def category_daily_trend(actions: DataFrame) -> DataFrame:
    """Clicks per category and logged day, with the category's previous logged day.

    ``previous_date`` and ``previous_clicks`` come from the category's latest
    earlier day with clicks (NULL on its first day); ``change`` is the
    difference. The window runs per category over at most one row per day.
    """
    daily = (
        actions.where(has_click())
        .groupBy(click_category().alias("category_id"), "date")
        .agg(F.count("*").alias("clicks"))
    )
    w = Window.partitionBy("category_id").orderBy("date")
    return daily.select(
        "category_id",
        "date",
        "clicks",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("clicks").over(w).alias("previous_clicks"),
        (F.col("clicks") - F.lag("clicks").over(w)).alias("change"),
    )


def hourly_activity(actions: DataFrame) -> DataFrame:
    """Rows per hour of day (0-23) read from action_time; unreadable times under NULL."""
    hour = F.regexp_extract("action_time", _HOUR, 1)
    value = F.when(hour != "", hour.cast("int"))
    return actions.groupBy(F.when((value >= 0) & (value <= 23), value).alias("hour")).agg(
        F.count("*").alias("actions"), F.count_distinct("session_id").alias("sessions")
    )


def path_funnel(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Sessions that reach each step of ``path`` in order, not necessarily in adjacent rows.

    A session reaches step 1 at its first row on the first page, and step k at
    its first row on the k-th page after the row where it reached step k-1
    (session order: action_time text, then seq). Only rows on the path's pages are
    read, and their places are compared directly; ``share`` is relative to step 1.
    """
    pages = [int(p) for p in path]
    place = F.struct("action_time", "seq")
    on_path = actions.where(F.col("page_id").isin(pages)).select("session_id", "page_id", place.alias("place"))
    reached = None
    for k, page in enumerate(pages, start=1):
        rows = on_path.where(F.col("page_id") == page)
        if reached is not None:
            rows = rows.join(reached.where(f"at{k - 1} IS NOT NULL"), "session_id").where(F.col("place") > F.col(f"at{k - 1}"))
        first = rows.groupBy("session_id").agg(F.min("place").alias(f"at{k}"))
        # Each step is stored, so that the next one and the counts don't repeat it.
        reached = first if reached is None else reached.join(first, "session_id", "left")
        shared_dir(actions.sparkSession)
        reached = reached.checkpoint()
    counts = reached.agg(*[F.count(f"at{k + 1}").alias(f"n{k + 1}") for k in range(len(pages))])
    steps = F.array(*[F.struct(F.lit(k + 1).cast("long").alias("step"), F.lit(p).cast("long").alias("page_id"), F.col(f"n{k + 1}").alias("sessions")) for k, p in enumerate(pages)])
    rows = counts.select("n1", F.explode(steps).alias("s")).select("n1", "s.*")
    return rows.select("step", "page_id", "sessions", F.when(F.col("n1") > 0, F.col("sessions") / F.col("n1")).alias("share"))


def session_visits(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each session into visits at inactivity gaps longer than ``gap_minutes``.

    Rows keep session order (action_time text, then seq). A row ends a visit
    when it is the session's last or the next row's time is more than the gap
    later (times read as in ``event_time``; an unreadable time never ends a
    visit). A visit runs from the row after the previous end, or the first row,
    to its end: (session_id, start_step, end_step, actions, start_time,
    end_time). A visit's last row already knows where and when the next one starts, so
    only these rows are put in order once more.
    """
    rows = actions.select("session_id", "action_time", "seq", event_time().alias("ts"))
    ordered = sequence_rows(rows, ["session_id"], ["action_time", "seq"], ["action_time", "ts"])
    gap = F.col("next_ts").cast("long") - F.col("ts").cast("long")
    ends = ordered.where(F.col("is_last") | (gap > gap_minutes * 60) | (F.col("step") == 1)).select(
        "session_id", "action_time", "step", "next_action_time", (F.col("is_last") | F.coalesce(gap > gap_minutes * 60, F.lit(False))).alias("ends")
    )
    # The session's first row starts a visit as if one had ended before it.
    edges = ends.select("session_id", F.explode(F.array(
        F.struct(F.lit(0).cast("long").alias("step"), F.lit(None).cast("string").alias("end_time"), F.col("action_time").alias("next_start"), (F.col("step") == 1).alias("used")),
        F.struct("step", F.col("action_time").alias("end_time"), F.col("next_action_time").alias("next_start"), F.col("ends").alias("used")),
    )).alias("e")).where("e.used").select("session_id", "e.*")
    previous = Window.partitionBy("session_id").orderBy("step")
    return edges.select(
        "session_id",
        (F.lag("step").over(previous) + 1).alias("start_step"),
        F.col("step").alias("end_step"),
        (F.col("step") - F.lag("step").over(previous)).alias("actions"),
        F.lag("next_start").over(previous).alias("start_time"),
        "end_time",
    ).where("start_step IS NOT NULL")


def visit_page_conversion(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH, gap_minutes: int = 30) -> DataFrame:
    """Single-hop conversion along ``path`` counting only pairs inside one visit.

    Like page conversion, but a pair whose second row comes more than
    ``gap_minutes`` after the first (a new visit) is not a transition. Visits
    (the denominator) still count every row on the step's first page.
    """
    spark = actions.sparkSession
    edges = path_edges(spark, path)
    rows = actions.select("session_id", "action_time", "seq", "page_id", event_time().alias("ts"))
    ordered = sequence_rows(rows, ["session_id"], ["action_time", "seq"], ["page_id", "ts"])
    gap = F.col("next_ts").cast("long") - F.col("ts").cast("long")
    inside = ordered.where(~F.col("is_last") & ~F.coalesce(gap > gap_minutes * 60, F.lit(False))).select(
        F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page")
    )
    transitions = path_transitions(inside, edges)
    visits = page_visits(path_actions(actions, path))
    return step_conversion(transition_counts(transitions), visits, edges).select("from_page", "to_page", "transitions", "visits", "rate")


def keyword_click_through(actions: DataFrame) -> DataFrame:
    """Per search term: searches, and how many were followed by a click later in the session.

    Terms are normalised as in the keyword report (trimmed, inner spaces
    collapsed, lower case). A search is followed by a click when any later
    row of its session (session order) is a click; that is, when its position
    is below the session's last click position, a per-session aggregate.
    """
    term = search_term()
    rows = actions.select(
        "session_id", "action_time", "seq",
        F.when(has_search(), term).alias("keyword"),
        has_click().alias("is_click"),
    )
    ordered = sequence_rows(rows, ["session_id"], ["action_time", "seq"], ["keyword", "is_click"])
    last_click = ordered.where(F.col("is_click")).groupBy("session_id").agg(F.max("step").alias("last_click"))
    searches = ordered.where(F.col("keyword").isNotNull() & (F.col("keyword") != "")).select("session_id", "step", "keyword")
    flagged = searches.join(last_click, "session_id", "left").select(
        "keyword", F.coalesce(F.col("step") < F.col("last_click"), F.lit(False)).alias("clicked")
    )
    return flagged.groupBy("keyword").agg(
        F.count("*").alias("searches"),
        F.count_if("clicked").alias("followed_by_click"),
        (F.count_if("clicked") / F.count("*")).alias("click_through"),
    )
