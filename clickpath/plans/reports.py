"""Read-only reports over a data folder: each takes (spark, data_dir) -> DataFrame.

Every report reads the stored tables of ``data_dir`` (see ``clickpath.sources``)
and returns a lazy DataFrame; nothing is collected. The operators hold the
logic; these functions only wire tables to operators with the default
parameters of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpath.operators import approx, baskets
from clickpath.operators import categories as cat
from clickpath.operators import crawlers, graph, models, recommend, removal, trends, users
from clickpath.operators import pageflow as pf
from clickpath.operators import profile as prof
from clickpath.operators import sessions as ses
from clickpath.sources.tables import read_actions, read_daily_counts, read_page_paths


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per category event of the log: seq, category_id, action_type."""
    return cat.category_events(read_actions(spark, data_dir))


def classify_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row's seq and single action type (click, order, pay or NULL)."""
    return cat.classify_actions(read_actions(spark, data_dir)).select("seq", "action_type")


def conflicting_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying two or more of a click, an order and a payment."""
    return cat.conflicting_actions(read_actions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click, order and payment totals per category."""
    return cat.category_counts(read_actions(spark, data_dir))


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (category_id, action_type)."""
    return cat.category_action_counts(read_actions(spark, data_dir))


def daily_category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per (logged day, category_id, action_type)."""
    return cat.daily_category_action_counts(read_actions(spark, data_dir))


def merge_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily counts (exact repeats once) plus the log's own counts, per key."""
    stored = cat.distinct_stored_counts(read_daily_counts(spark, data_dir))
    return cat.merge_action_counts(stored, cat.category_action_counts(read_actions(spark, data_dir)))


def pivot_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily counts as one wide row per category."""
    stored = cat.distinct_stored_counts(read_daily_counts(spark, data_dir))
    return cat.pivot_action_counts(stored)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories ranking highest by clicks, then orders, then payments."""
    return cat.top_categories(read_actions(spark, data_dir))


def top_categories_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten top categories of every logged day."""
    return cat.top_categories_by(read_actions(spark, data_dir), "date")


def top_categories_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten top categories of every city (NULL city is one group)."""
    return cat.top_categories_by(read_actions(spark, data_dir), "city_id")


def top_categories_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten top categories over stored history plus the current log."""
    merged = merge_action_counts(spark, data_dir)
    return cat.rank_categories(cat.pivot_action_counts(merged))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products ranking highest by clicks, then orders, then payments."""
    return cat.top_products(read_actions(spark, data_dir))


def category_conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per click and payments per order of every category."""
    return cat.category_conversion_ratios(read_actions(spark, data_dir))


def odd_category_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items that are not plain integers, with their counts."""
    return cat.odd_category_ids(read_actions(spark, data_dir))


def session_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per (category_id, session_id)."""
    return ses.session_click_counts(ses.click_actions(read_actions(spark, data_dir)))


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each of the ten top categories, the ten sessions that clicked it most."""
    return ses.top_sessions_per_category(read_actions(spark, data_dir))


def top_sessions_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every clicked category, the ten sessions that clicked it most."""
    return ses.top_sessions_every_category(read_actions(spark, data_dir))


def nest_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top sessions as one row per category holding its ranked list."""
    return ses.nest_top_sessions(top_sessions_per_category(spark, data_dir))


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per page, any action type."""
    return pf.page_visits(read_actions(spark, data_dir))


def session_page_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's pages in time order, one row per step."""
    return ses.session_page_sequences(read_actions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of consecutive pages of a session."""
    return pf.page_transitions(read_actions(spark, data_dir))


def transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each directed page pair over all sessions."""
    return pf.count_transitions(read_actions(spark, data_dir))


def page_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop rate of every observed page pair."""
    return pf.page_transition_rates(read_actions(spark, data_dir))


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop conversion along the default path 1..6."""
    return pf.page_conversion(read_actions(spark, data_dir))


def page_conversion_all_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-hop conversion for every stored page path."""
    return pf.page_conversion_all_paths(read_actions(spark, data_dir), read_page_paths(spark, data_dir))


def page_conversion_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-path conversion day by day."""
    return pf.page_conversion_per_day(read_actions(spark, data_dir))


def path_cumulative_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running product of the default path's single-hop rates."""
    return pf.path_cumulative_conversion(read_actions(spark, data_dir))


def session_entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per first page."""
    return ses.session_entry_pages(read_actions(spark, data_dir))


def session_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per last page and the exit rate of each page."""
    return ses.session_exit_pages(read_actions(spark, data_dir))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per number of actions."""
    return ses.session_length_histogram(read_actions(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per session."""
    return ses.session_summary(read_actions(spark, data_dir))


def action_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs, sentinels and distinct values of every log column."""
    return prof.column_profile(read_actions(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals: rows, sessions, users, rows by type, searches."""
    return prof.daily_activity(read_actions(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per user."""
    return prof.user_activity(read_actions(spark, data_dir))


def page_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: views, searches, clicks, orders and payments."""
    return prof.page_action_mix(read_actions(spark, data_dir))


def late_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged under another day than their action time."""
    return prof.late_actions(read_actions(spark, data_dir))


def top_search_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most searched terms, case and spacing merged."""
    return prof.top_search_keywords(read_actions(spark, data_dir))


def category_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: distinct sessions that clicked, ordered, paid, and did all three."""
    return prof.category_session_funnel(read_actions(spark, data_dir))


def category_co_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that clicked both categories of a pair."""
    return prof.category_co_clicks(read_actions(spark, data_dir))


def category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the five categories most often clicked in the same sessions."""
    return prof.category_recommendations(read_actions(spark, data_dir))


def next_page_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely next page of every page and its probability."""
    return prof.next_page_model(read_actions(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages in the weighted graph of observed transitions."""
    return graph.page_rank(transition_counts(spark, data_dir))


def page_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub and authority scores of pages in the weighted transition graph."""
    return graph.hubs_authorities(transition_counts(spark, data_dir))


def approx_distinct_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clicking sessions per category (HyperLogLog++)."""
    return approx.approx_distinct_sessions_per_category(read_actions(spark, data_dir))


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per logged day (HyperLogLog++)."""
    return approx.approx_distinct_users_per_day(read_actions(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search terms making up at least 1% of searches, with their shares."""
    return approx.frequent_keywords(read_actions(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per session."""
    return approx.session_length_quantiles(read_actions(spark, data_dir))


def sampled_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-path conversion estimated on a 10% sample of sessions."""
    return approx.sampled_page_conversion(read_actions(spark, data_dir))


def session_pay_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's chance to pay, scored from its first rows by a logistic model."""
    return models.session_pay_propensity(read_actions(spark, data_dir))


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour segments of sessions by k-means on their action mix and page use."""
    return models.session_clusters(read_actions(spark, data_dir))


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks per category and day, against the category's previous day with clicks."""
    return trends.category_daily_trend(read_actions(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and sessions per hour of day."""
    return trends.hourly_activity(read_actions(spark, data_dir))


def path_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions reaching each step of the default path in order (gaps allowed)."""
    return trends.path_funnel(read_actions(spark, data_dir))


def session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits inside sessions, split at inactivity gaps of more than 30 minutes."""
    return trends.session_visits(read_actions(spark, data_dir))


def visit_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default-path conversion counting only pairs inside one visit (30-minute gaps)."""
    return trends.visit_page_conversion(read_actions(spark, data_dir))


def keyword_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search term, the share of searches followed by a click in the same session."""
    return trends.keyword_click_through(read_actions(spark, data_dir))


def category_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-click lift of every category pair clicked in a common session."""
    return prof.category_pair_lift(read_actions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users back on each later day, per day on which they were first seen."""
    return users.user_retention(read_actions(spark, data_dir))


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered products that their user has not paid for since."""
    return users.unpaid_orders(read_actions(spark, data_dir))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per page on which the user last clicked the paid category."""
    return users.last_click_attribution(read_actions(spark, data_dir))


def page_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median seconds that visitors stay on each page."""
    return pf.page_dwell_times(read_actions(spark, data_dir))


def frequent_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten six-page paths that most sessions walk."""
    return pf.frequent_page_paths(read_actions(spark, data_dir))


def daily_counts_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily counts that differ from a recount of the log."""
    return cat.audit_daily_counts(read_daily_counts(spark, data_dir), read_actions(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for each user that the user has not clicked, learned from what all users click, order and pay."""
    return recommend.recommend_products(read_actions(spark, data_dir))


def crawler_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that behave like crawlers, so that reports can leave them out."""
    return crawlers.crawler_sessions(read_actions(spark, data_dir))


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying users scored by how recently, how often and how much they paid."""
    return users.user_value_scores(read_actions(spark, data_dir))


def order_product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that are ordered together, and how much more often than by chance."""
    return baskets.order_product_rules(read_actions(spark, data_dir))


def page_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of payments that would be lost if everyone who reaches a page left."""
    return removal.page_removal_effects(read_actions(spark, data_dir))
