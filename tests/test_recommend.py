"""Recommendations hold only unclicked products, and find held-out clicks more often than the most popular products do."""

from __future__ import annotations

import random

from builders import action, actions_df, data_dir

from clickpath.operators import recommend
from clickpath.operators.recommend import recommend_products, user_tastes
from clickpath.sources.tables import read_actions


def test_held_out_clicks_are_found_more_often_than_by_popularity(spark):
    """Made-up users like one of six groups of products; a third of their clicks is held out."""
    rng = random.Random(1)
    rows, held = [], {}
    for user in range(240):
        liked = [100 * (user % 6) + min(int(rng.expovariate(0.08)), 39) for _ in range(30)] + [900 + rng.randint(0, 4) for _ in range(3)]
        liked = list(dict.fromkeys(liked))
        rng.shuffle(liked)
        held[10**10 + user] = {str(p) for p in liked[: len(liked) // 3]}
        rows += [(10**10 + user, p) for p in liked[len(liked) // 3 :]]
    log = actions_df(spark, [action(i, user_id=u, click_category_id=1, click_product_id=p) for i, (u, p) in enumerate(rows)])
    got = recommend_products(log, n=10).collect()
    clicked = {(u, str(p)) for u, p in rows}
    assert len(got) == 240 * 10 and not clicked & {(r.user_id, r.product_id) for r in got}
    counts = {}
    for _, p in rows:
        counts[str(p)] = counts.get(str(p), 0) + 1
    order = sorted(counts, key=lambda p: -counts[p])
    popular = sum(len(held[u] & set([p for p in order if (u, p) not in clicked][:10])) for u in held)
    assert sum(r.product_id in held[r.user_id] for r in got) > 1.5 * popular


def test_every_user_of_the_log_gets_ten_unclicked_products(spark):
    log = read_actions(spark, data_dir("sf0.001"))
    got = recommend_products(log).toPandas()
    clicked = user_tastes(log).where("clicked").toPandas()
    assert not set(zip(got.user_id, got.product_id)) & set(zip(clicked.user_id, clicked.product_id))
    assert set(got.user_id) == {r[0] for r in log.select("user_id").distinct().collect()}
    assert (got.groupby("user_id").size() == 10).all() and (got.groupby("user_id")["rank"].max() == 10).all()


def test_users_who_only_look_get_popular_products_and_few_are_left_for_others(spark):
    rows = [action(1, user_id=1, click_category_id=1, click_product_id=5), action(2, user_id=2, click_category_id=1, click_product_id=6), action(3, user_id=3)]
    got = {(r.user_id, r.product_id) for r in recommend_products(actions_df(spark, rows)).collect()}
    assert got == {(1, "6"), (2, "5"), (3, "5"), (3, "6")}
    assert recommend_products(actions_df(spark, rows[2:])).collect() == []
    assert recommend_products(actions_df(spark, [])).collect() == []


def test_best_products_are_found_across_blocks_and_passed_on_without_clicked_ones(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 16)
    monkeypatch.setattr(recommend, "USERS_AT_ONCE", 5)
    rng = random.Random(2)
    vector = lambda: [float(rng.randint(-50, 50)), rng.random()]
    # Made-up users; the first clicked everything, the second all but two products, the third nothing.
    clicked = [list(range(50)), list(range(2, 50)), []] + [rng.sample(range(50), rng.randint(0, 45)) for _ in range(37)]
    users, items = [(u, vector(), c) for u, c in enumerate(clicked)], [(i, vector()) for i in range(50)]
    got = recommend.best_unclicked(
        spark.createDataFrame(users, "user int, features array<float>, clicked array<int>"), spark.createDataFrame(items, "item int, features array<float>"), 4
    )
    want = []
    for u, a, known in users:
        fits = sorted((-(a[0] * b[0] + a[1] * b[1]), i) for i, b in items if i not in known)
        want += [(u, rank, i) for rank, (_, i) in enumerate(fits[:4], 1)]
    assert sorted((r.user, r["rank"], r.item) for r in got.collect()) == want
