"""Planted crawlers are found; long and short shopper sessions are spared."""

from __future__ import annotations

import random

from builders import action, actions_df, data_dir

from clickpath.operators.crawlers import crawler_sessions, score_sessions
from clickpath.sources.tables import read_actions


def test_planted_crawlers_are_found_and_long_shoppers_spared(spark):
    """Made-up sessions: 600 shoppers, five of them very busy, and three crawlers that never buy."""
    rng, rows = random.Random(2), []

    def session(name, size, hours, buys):
        first = rng.randint(0, 23)
        for i in range(size):
            at = first + i * hours // size
            time = f"2024-01-{1 + at // 24:02d} {at % 24:02d}:{rng.randint(0, 59):02d}:00"
            rows.append(action(len(rows), session_id=name, action_time=time, order_category_ids="3" if rng.random() < buys else "null"))

    for i in range(600):
        session(f"shopper{i}", rng.randint(1, 30), rng.choice([1, 1, 2]), 0.1)
    for i in range(5):
        session(f"busy{i}", 400, 8, 0.1)
    for i in range(3):
        session(f"crawler{i}", 900, 150, 0)
    scored = score_sessions(actions_df(spark, rows)).toPandas()
    assert len(scored) == 608 and set(scored[scored.crawler].session_id) == {f"crawler{i}" for i in range(3)}


def test_finds_the_crawler_of_the_log_and_little_else(spark):
    log = read_actions(spark, data_dir("sf0.01"))
    found = {r.session_id for r in crawler_sessions(log).collect()}
    crawler = {r[0] for r in log.where("user_id = 900000001").select("session_id").distinct().collect()}
    assert crawler <= found and len(found) < 0.005 * log.select("session_id").distinct().count()


def test_empty_log(spark):
    assert crawler_sessions(actions_df(spark, [])).collect() == []
