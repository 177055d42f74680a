"""The search over Voronoi cells equals comparing all rows, ties included."""

from __future__ import annotations

import numpy as np
import pytest

from clickpath.llm import exact_search
from clickpath.llm.exact_search import best_matches, needed_cells

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, queries, k):
    """(query, rank, id, score) of each query row by comparing it with every row."""
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v)
    dot = lambda a, b: float(sum(x * y for x, y in zip(a, b, strict=False)))
    out = []
    for i, q in queries:
        if i is None or not usable(q):
            continue
        scores = sorted((-dot(q, v), j) for j, v in rows if j is not None and j != i and usable(v))
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:k], 1)]
    return sorted(out)


def made_up_vectors(rng, size=3, groups=6):
    """Whole numbers around a few far centres, with many equal rows, odd lengths and unusable rows."""
    centres = rng.integers(-200, 200, (groups, size))
    vectors = [(centres[rng.integers(groups)] + rng.integers(-6, 7, size)).tolist() for _ in range(500)]
    vectors += [vectors[0]] * 200 + [[0] * size] * 5 + [[7], [1] * (size + 2)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    return rows + [(None, [1.0]), (9001, None), (9002, []), (9003, [1.0, None]), (9004, [float("nan")]), (9005, [float("inf")]), (3, [5.0] * size)]


@pytest.mark.parametrize("k,block,part", [(5, 60, 9), (1, 20_000, 20_000), (800, 100, 1000)])
def test_equals_brute_force(spark, monkeypatch, k, block, part):
    monkeypatch.setattr(exact_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(exact_search, "PART_QUERIES", part)
    monkeypatch.setattr(exact_search, "SCORES", 500)
    rows = made_up_vectors(np.random.default_rng(k))
    queries = [r for r in rows if r[0] is None or r[0] % 20 == 0 or r[0] > 9000 or r[0] == 3]
    frame = lambda part: spark.createDataFrame([(*r, "x") for r in part], SCHEMA)
    got = best_matches(frame(rows).repartition(3), frame(queries), k=k, pivots=12).collect()
    assert sorted(tuple(r) for r in got) == brute(rows, queries, k)


def test_far_cells_are_left_out(spark):
    """Queries near one of two opposite centres need no rows of the other."""
    centres = np.array([[100.0, 0.0], [-100.0, 0.0]])
    row = lambda **x: type("Row", (), x)
    cells = [row(cell=c, far=2.0) for c in (0, 1)]
    pairs = needed_cells(centres, [row(cell=0, far=1.0, length=101.0)], cells, [row(cell=c, far=0.5) for c in (0, 0, 0, 1, 1, 1)], k=2)
    assert [(g, c) for g, c, _ in pairs] == [(0, 0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(1, [1.0], "x")], SCHEMA)
    for data, queries in ((none, some), (some, none), (none, none), (some, some)):
        assert best_matches(data, queries).collect() == []
