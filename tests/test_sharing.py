"""The shareable log hides ids, rare terms and rare cities, and nothing else."""

from __future__ import annotations

import hashlib
import hmac

from builders import action, actions_df, data_dir

from clickpath.operators.sharing import shareable_actions
from clickpath.sources.tables import read_actions


def test_ids_rare_terms_and_rare_cities_are_hidden(spark):
    """Made-up searches: three users look for tea, two for gin, and one user lives in city 8."""
    rows = [
        action(1, user_id=1, search_keyword="Tea"),
        action(2, user_id=2, search_keyword=" tea "),
        action(3, user_id=3, search_keyword="TEA"),
        action(4, user_id=1, search_keyword="gin", session_id="S1"),
        action(5, user_id=2, search_keyword="gin", city_id=None),
        action(6, user_id=2, search_keyword="gin", city_id=8),
        action(7, user_id=3, search_keyword=None),
        action(8, user_id=3, search_keyword="  "),
    ]
    got = sorted(shareable_actions(actions_df(spark, rows), b"made up", min_users=3).collect(), key=lambda r: r.seq)
    assert [r.search_keyword for r in got] == ["Tea", " tea ", "TEA", "*", "*", "*", None, "*"]
    assert [r.city_id for r in got] == [1, 1, 1, 1, None, None, 1, 1]
    digest = lambda text: hmac.new(b"made up", text.encode(), hashlib.sha256).hexdigest()
    assert got[0].user_key == digest("user 1") and got[3].session_key == digest("session S1")


def test_everything_else_stays(spark):
    log = read_actions(spark, data_dir("odd"))
    copy = shareable_actions(log, b"made up")
    same = [c for c in log.columns if c not in ("user_id", "session_id", "search_keyword", "city_id")]
    assert copy.columns == [{"user_id": "user_key", "session_id": "session_key"}.get(c, c) for c in log.columns]
    assert copy.count() == log.count() and copy.select(same).exceptAll(log.select(same)).isEmpty()
    for key, value in (("user_key", "user_id"), ("session_key", "session_id")):
        assert copy.select(key).distinct().count() == log.select(value).distinct().count()
