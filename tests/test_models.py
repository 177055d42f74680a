"""Session models: held-out accuracy and nearest-centre assignment."""

from __future__ import annotations

import random

import numpy as np
from builders import action, actions_df, data_dir

from clickpath.operators import models
from clickpath.sources.tables import read_actions


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_pay_propensity_beats_chance_on_held_out_sessions(spark):
    """Made-up sessions: those that click early pay more often later. Half of all sessions end early and never pay."""
    rng, rows = random.Random(6), []
    for i in range(1200):
        keen = rng.random() < 0.5
        length = rng.choice([3, 9])
        for step in range(length):
            click = 4 if step < 5 and rng.random() < (0.8 if keen else 0.2) else -1
            pays = step == 7 and rng.random() < (0.8 if keen else 0.2)
            rows.append(action(len(rows), session_id=f"s{i}", action_time=f"2024-01-01 10:00:{step:02d}", click_category_id=click, pay_category_ids="3" if pays else "null"))
    rows.append(action(len(rows), session_id="open", action_time="2024-01-09 10:00:00"))
    scored = models.session_pay_propensity(actions_df(spark, rows)).toPandas()
    assert scored.pay_probability.between(0, 1).all()
    assert (scored[scored.split == "short"].paid.isna()).all() and (scored.split == "short").sum() > 400
    test = scored[scored.split == "test"]
    assert auc(test.pay_probability, test.paid) > 0.75
    # The outcome must not follow from whether a session went on: the mean chance of those trained on is their share of payers.
    train = scored[scored.split == "train"]
    assert abs(train.pay_probability.mean() - train.paid.mean()) < 0.02 and 0.4 < train.paid.mean() < 0.6


def test_every_session_sits_at_its_nearest_centre(spark):
    log = read_actions(spark, data_dir("sf0.001"))
    clusters = models.session_clusters(log, k=4).toPandas()
    assert clusters.session_id.is_unique
    assert clusters.session_id.nunique() == log.select("session_id").distinct().count()
    x = clusters[models.SEGMENT_FEATURES].to_numpy()
    z = (x - x.mean(0)) / np.where(x.std(0, ddof=1) > 0, x.std(0, ddof=1), 1)
    centres = np.array([z[clusters.cluster == c].mean(0) for c in sorted(clusters.cluster.unique())])
    nearest = np.argmin(((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
    labels = np.searchsorted(sorted(clusters.cluster.unique()), clusters.cluster)
    assert (nearest == labels).mean() > 0.99
