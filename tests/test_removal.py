"""Removal effects equal a direct solution of the chain without each page."""

from __future__ import annotations

import random

import numpy as np
import pytest
from builders import action, actions_df

from clickpath.operators.removal import page_removal_effects


def solved(walks):
    """The effects by one dense solution for each page; a walk is (pages, whether it ends in payment)."""
    pages = sorted({p for steps, _ in walks for p in steps})
    at, n = {p: i for i, p in enumerate(pages)}, len(pages)
    moves, start, paid, visits = np.zeros((n, n)), np.zeros(n), np.zeros(n), np.zeros(n)
    for steps, pays in walks:
        start[at[steps[0]]] += 1 / len(walks)
        paid[at[steps[-1]]] += pays
        for a, b in zip(steps, steps[1:]):
            moves[at[a], at[b]] += 1
        for a in steps:
            visits[at[a]] += 1
    moves, paid = moves / visits[:, None], paid / visits
    whole = sum(pays for _, pays in walks) / len(walks)
    effects = {}
    for p in pages:
        rest = [i for i in range(n) if pages[i] != p]
        left = start[rest] @ np.linalg.solve(np.eye(n - 1) - moves[np.ix_(rest, rest)], paid[rest])
        effects[p] = (sum(pays and p in steps for steps, pays in walks), 1 - left / whole)
    return effects


def test_effects_equal_a_direct_solution(spark):
    """Made-up sessions with reloads, repeated rows and rows after the first payment."""
    rng = random.Random(5)
    rows, walks = [], []
    for s in range(60):
        steps, pays = [rng.choice([1, 1, 2, 3, 7, 2**40]) for _ in range(rng.randint(1, 6))], s % 3 == 0
        walks.append((steps, pays))
        kept = [dict(session_id=f"s{s}", page_id=p) for p in steps]
        if pays:
            kept[-1]["pay_category_ids"] = "5"
            kept += [dict(session_id=f"s{s}", page_id=9), dict(session_id=f"s{s}", page_id=1, pay_category_ids="5")]
        made = [action(100 * s + i, **fields) for i, fields in enumerate(kept)]
        # The first payment was delivered twice; the copy comes after it.
        rows += made + ([made[len(steps) - 1]] if pays else [])
    got = {r.page_id: (r.paying_sessions, r.removal_effect) for r in page_removal_effects(actions_df(spark, rows)).collect()}
    want = solved(walks)
    assert got.keys() == want.keys()
    for page, (sessions, effect) in want.items():
        assert got[page][0] == sessions and got[page][1] == pytest.approx(effect, rel=1e-6, abs=1e-9)


def test_no_payment_gives_no_effect(spark):
    assert [tuple(r) for r in page_removal_effects(actions_df(spark, [action(1, page_id=4)])).collect()] == [(4, 0, None)]
    assert page_removal_effects(actions_df(spark, [])).collect() == []
