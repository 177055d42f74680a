"""Operators on small logs built here: golden values and the edge rules."""

from __future__ import annotations

from builders import action, actions_df, golden
from pyspark.sql import functions as F

from clickpath.functions.actions import split_ids
from clickpath.operators import categories as cat
from clickpath.operators import pageflow as pf
from clickpath.operators import sessions as ses


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_golden_top_categories(spark):
    got = tuples(cat.top_categories(golden(spark)).orderBy("rank"))
    assert got == [
        (1, "2", 3, 3, 1),
        (2, "1", 3, 1, 1),
        (3, "4", 1, 0, 0),
        (4, "3", 0, 2, 0),
        (5, "5", 0, 0, 1),
    ]


def test_golden_event_and_pair_counts(spark):
    log = golden(spark)
    assert cat.category_events(log).count() == 16
    assert pf.page_transitions(log).count() == 9


def test_golden_top_sessions(spark):
    got = sorted(tuples(ses.top_sessions_per_category(golden(spark))))
    assert got == sorted(
        [("1", "s1", 2, 1), ("1", "s2", 1, 2), ("2", "s3", 2, 1), ("2", "s2", 1, 2), ("4", "s4", 1, 1)]
    )


def test_golden_page_conversion(spark):
    got = sorted(tuples(pf.page_conversion(golden(spark))))
    assert got == [(1, 2, 2, 5, 0.4), (2, 3, 1, 3, 1 / 3), (3, 4, 1, 1, 1.0), (5, 6, 1, 1, 1.0)]


def test_split_follows_jvm_rules(spark):
    cases = ["1,2,", "1,,2", ",", "", "NULL", "01, 1", ",1", "3,3,17"]
    df = spark.createDataFrame([(c,) for c in cases], "ids string")
    got = [r[0] for r in df.select(split_ids("ids")).collect()]
    assert got == [["1", "2"], ["1", "", "2"], [], [""], ["NULL"], ["01", " 1"], ["", "1"], ["3", "3", "17"]]


def test_sentinels_and_verbatim_ids(spark):
    log = actions_df(
        spark,
        [
            action(1, click_category_id=0),
            action(2, click_category_id=-2),
            action(3, order_category_ids="NULL"),
            action(4, order_category_ids=",", pay_category_ids="7"),
            action(5, click_category_id=1),
            action(6, order_category_ids="01, 1"),
            action(7, click_category_id=None, order_category_ids=None, pay_category_ids="8"),
        ],
    )
    counts = {r.category_id: (r.click_count, r.order_count, r.pay_count) for r in cat.category_counts(log).collect()}
    assert counts == {
        "0": (1, 0, 0),
        "-2": (1, 0, 0),
        "NULL": (0, 1, 0),
        "1": (1, 0, 0),
        "01": (0, 1, 0),
        " 1": (0, 1, 0),
        "8": (0, 0, 1),
    }


def test_ties_break_by_code_point(spark):
    log = actions_df(spark, [action(i, click_category_id=i) for i in range(1, 13)])
    got = [r.category_id for r in cat.top_categories(log).orderBy("rank").collect()]
    assert got == ["1", "10", "11", "12", "2", "3", "4", "5", "6", "7"]
    sessions = actions_df(spark, [action(i, session_id=f"s{i:02d}", click_category_id=1) for i in range(1, 13)])
    got = [r.session_id for r in ses.top_sessions_per_category(sessions).orderBy("rank").collect()]
    assert got == [f"s{i:02d}" for i in range(1, 11)]


def test_top_category_without_clicks_has_no_sessions(spark):
    log = actions_df(spark, [action(1, order_category_ids="3")])
    assert cat.top_categories(log).count() == 1
    assert ses.top_sessions_per_category(log).count() == 0


def test_underscore_session_stays_whole(spark):
    log = actions_df(spark, [action(1, session_id="a_b", click_category_id=7)])
    assert tuples(ses.top_sessions_per_category(log)) == [("7", "a_b", 1, 1)]


def test_order_is_text_then_seq(spark):
    # '9:00' sorts after '10:00' as text, so the pair is 2 -> 1.
    log = actions_df(
        spark,
        [
            action(1, page_id=1, action_time="2024-01-01 9:00:00"),
            action(2, page_id=2, action_time="2024-01-01 10:00:00"),
        ],
    )
    assert tuples(pf.page_transitions(log).select("from_page", "to_page")) == [(2, 1)]
    assert pf.page_conversion(log).count() == 0
    same_time = actions_df(
        spark,
        [action(1, page_id=2, action_time="2024-01-01 10:00:00"), action(2, page_id=1, action_time="2024-01-01 10:00:00")],
    )
    assert tuples(pf.page_transitions(same_time).select("from_page", "to_page")) == [(2, 1)]


def test_pairs_are_formed_before_filtering(spark):
    log = actions_df(spark, [action(1, page_id=3), action(2, page_id=20), action(3, page_id=4)])
    assert pf.page_conversion(log).count() == 0
    split = actions_df(spark, [action(1, page_id=1, session_id="s1"), action(2, page_id=2, session_id="s2")])
    assert pf.page_conversion(split).count() == 0


def test_rate_counts_rows_not_sessions(spark):
    log = actions_df(spark, [action(i, page_id=p) for i, p in enumerate([1, 2, 1, 2, 1], start=1)])
    assert tuples(pf.page_conversion(log)) == [(1, 2, 2, 3, 2 / 3)]


def test_repeated_path_steps_and_wide_ids(spark):
    log = actions_df(spark, [action(1, page_id=1), action(2, page_id=2)])
    assert tuples(pf.page_conversion(log, [1, 2, 1, 2])) == [(1, 2, 1, 1, 1.0)]
    wide = actions_df(spark, [action(1, page_id=4294967297), action(2, page_id=2)])
    assert pf.page_conversion(wide).count() == 0
    assert tuples(pf.page_conversion(wide, [4294967297, 2])) == [(4294967297, 2, 1, 1, 1.0)]


def test_empty_log_gives_empty_results_with_schemas(spark):
    log = actions_df(spark, [])
    assert cat.top_categories(log).columns == ["rank", "category_id", "click_count", "order_count", "pay_count"]
    assert cat.top_categories(log).count() == 0
    assert ses.top_sessions_per_category(log).count() == 0
    assert pf.page_conversion(log).count() == 0


def test_long_and_wide_counts_agree(spark):
    log = golden(spark)
    wide = sorted(tuples(cat.category_counts(log)))
    pivoted = sorted(tuples(cat.pivot_action_counts(cat.category_action_counts(log))))
    assert wide == pivoted


def test_merge_of_any_split_equals_whole(spark):
    log = golden(spark)
    a = cat.category_action_counts(log.where(F.col("seq") <= 6))
    b = cat.category_action_counts(log.where(F.col("seq") > 6))
    assert sorted(tuples(cat.merge_action_counts(a, b))) == sorted(tuples(cat.category_action_counts(log)))


def test_repartitioning_changes_nothing(spark):
    log = golden(spark)
    base = sorted(tuples(pf.page_conversion(log)))
    assert sorted(tuples(pf.page_conversion(log.repartition(7, "seq")))) == base


def test_pairs_are_rows_minus_sessions_and_rates_in_unit_interval(spark):
    log = golden(spark)
    sessions = log.select("session_id").distinct().count()
    assert pf.page_transitions(log).count() == log.count() - sessions
    rates = [r.rate for r in pf.page_transition_rates(log).collect()]
    assert rates and all(0 < r <= 1 for r in rates)


def test_plans_stay_in_the_jvm(spark):
    log = golden(spark)
    for df in (cat.top_categories(log), ses.top_sessions_per_category(log), pf.page_conversion(log)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
    q2 = ses.top_sessions_per_category(log)
    q2.collect()
    assert "WindowGroupLimit" in q2._jdf.queryExecution().executedPlan().toString()


def test_co_clicks_grid_equals_plain_pairs(spark):
    from clickpath.operators import profile

    # One session clicks 40 categories, others a few; a small cell forces the grid.
    rows = [action(i, session_id="hot", click_category_id=i) for i in range(1, 41)]
    rows += [action(100 + i, session_id=f"s{i % 7}", click_category_id=i % 11) for i in range(60)]
    log = actions_df(spark, rows)
    plain = sorted(tuples(profile.category_co_clicks(log, cell=1000)))
    gridded = sorted(tuples(profile.category_co_clicks(log, cell=6)))
    assert plain == gridded
    assert any(a == "1" and b == "40" for a, b, _ in plain)


def test_session_visits_split_at_gaps(spark):
    from clickpath.operators import trends

    # A pause inside one hour, one over the turn of an hour, and a repeated time.
    times = ["10:00:00", "10:10:00", "10:50:00", "11:05:00", "11:05:00", "13:00:00"]
    log = actions_df(spark, [action(i, action_time=f"2024-01-01 {t}") for i, t in enumerate(times, start=1)])
    got = sorted(tuple(r)[1:] for r in trends.session_visits(log).collect())
    day = "2024-01-01 "
    assert got == [
        (1, 2, 2, day + "10:00:00", day + "10:10:00"),
        (3, 5, 3, day + "10:50:00", day + "11:05:00"),
        (6, 6, 1, day + "13:00:00", day + "13:00:00"),
    ]


def test_path_funnel_allows_gaps_and_keeps_order(spark):
    from clickpath.operators import trends

    def visit(session, pages, hour):
        return [action(i + 100 * hour, session_id=session, page_id=p, action_time=f"2024-01-01 {hour + i}:00:00") for i, p in enumerate(pages)]

    # s1 goes 1, 2, 3 with a detour; s2 has page 2 only before page 1; s3 never sees page 1.
    log = actions_df(spark, visit("s1", [1, 9, 2, 1, 3], 10) + visit("s2", [2, 1, 3], 11) + visit("s3", [2, 3], 12))
    got = sorted(tuple(r) for r in trends.path_funnel(log, [1, 2, 3]).collect())
    assert got == [(1, 1, 2, 1.0), (2, 2, 1, 0.5), (3, 3, 1, 0.5)]


def test_keyword_click_through_counts_later_clicks_only(spark):
    from clickpath.operators import trends

    rows = [
        action(1, search_keyword=" Red  Shoe ", action_time="2024-01-01 10:00:00"),
        action(2, click_category_id=3, action_time="2024-01-01 11:00:00"),
        action(3, search_keyword="red shoe", action_time="2024-01-01 12:00:00"),
        action(4, search_keyword="\u039f\u0394\u039f\u03a3", session_id="s2"),
    ]
    got = sorted(tuple(r) for r in trends.keyword_click_through(actions_df(spark, rows)).collect())
    assert got == [("red shoe", 2, 1, 0.5), ("\u03bf\u03b4\u03bf\u03c3", 1, 0, 0.0)]
