"""Graph scores against a dense eigen-solve of the same small graph."""

from __future__ import annotations

import numpy as np
import pytest

from clickpath.operators.graph import hubs_authorities, page_rank

# A small weighted graph with a self pair, a dangling page (5) and a page with
# no incoming edge (1).
EDGES = [(1, 2, 3), (2, 3, 1), (3, 2, 2), (2, 2, 4), (3, 4, 5), (4, 2, 1), (4, 5, 2), (2, 5, 1)]


def dense(edges):
    pages = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {p: i for i, p in enumerate(pages)}
    a = np.zeros((len(pages), len(pages)))
    for f, t, w in edges:
        a[ix[f], ix[t]] = w
    return pages, ix, a


def edges_df(spark):
    return spark.createDataFrame(EDGES, "from_page long, to_page long, transitions long")


@pytest.mark.parametrize("damping", [0.85, 0.99])
def test_page_rank_matches_eigenvector(spark, damping):
    pages, ix, a = dense(EDGES)
    n = len(pages)
    out = a.sum(1)
    p = np.divide(a, out[:, None], out=np.zeros_like(a), where=out[:, None] > 0)
    m = damping * p.T + damping * np.outer(np.ones(n), out == 0) / n + (1 - damping) / n
    w, v = np.linalg.eig(m)
    want = np.abs(v[:, np.argmax(w.real)].real)
    want /= want.sum()
    got = {r.page_id: r.score for r in page_rank(edges_df(spark), damping).collect()}
    assert set(got) == set(pages)
    for page in pages:
        assert abs(got[page] - want[ix[page]]) <= 1e-9 * want[ix[page]]


def test_scores_that_do_not_settle_raise(spark):
    with pytest.raises(RuntimeError):
        page_rank(edges_df(spark), max_rounds=1)
    with pytest.raises(RuntimeError):
        hubs_authorities(edges_df(spark), max_rounds=1)


def test_hubs_and_authorities_match_eigenvectors(spark):
    pages, ix, a = dense(EDGES)
    _, va = np.linalg.eigh(a.T @ a)
    _, vh = np.linalg.eigh(a @ a.T)
    auth = np.abs(va[:, -1]) / np.abs(va[:, -1]).sum()
    hub = np.abs(vh[:, -1]) / np.abs(vh[:, -1]).sum()
    got = {
        r.page_id: (r.hub, r.authority)
        for r in hubs_authorities(edges_df(spark)).collect()
    }
    for page in pages:
        h, au = got[page]
        assert abs(h - hub[ix[page]]) <= 1e-8 * max(hub[ix[page]], 1e-300) or hub[ix[page]] < 1e-15 and h == 0
        assert abs(au - auth[ix[page]]) <= 1e-8 * max(auth[ix[page]], 1e-300) or auth[ix[page]] < 1e-15 and au == 0
    assert got[1][1] == 0.0
    assert got[5][0] == 0.0


def test_groups_without_a_link_between_them(spark):
    # Pages 11 and 12 form a weaker group of their own; in the limit it has no share of the scores.
    edges = spark.createDataFrame([*EDGES, (11, 12, 2), (12, 11, 1), (None, 2, 9)], "from_page long, to_page long, transitions long")
    apart = {r.page_id: r for r in hubs_authorities(edges).collect()}
    alone = {r.page_id: r for r in hubs_authorities(edges_df(spark)).collect()}
    assert apart[11].authority == apart[12].authority == apart[11].hub == apart[12].hub == 0.0
    assert set(apart) == {*alone, 11, 12}
    assert all(abs(apart[p].authority - alone[p].authority) < 1e-9 for p in alone)


def test_no_edges(spark):
    assert page_rank(edges_df(spark).limit(0)).collect() == []
    assert hubs_authorities(edges_df(spark).limit(0)).collect() == []
