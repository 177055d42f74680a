"""Word and bigram scores equal a plain count; the bigram model is better on held-out made-up text and never above 1."""

from __future__ import annotations

import math
import random
from collections import Counter

from clickpath.llm.language_model import MASS, score_texts


def made_up_prose(rng):
    """Words follow each other by rule, so that a bigram tells more than a word."""
    word, out = rng.randint(0, 199), []
    for _ in range(rng.randint(0, 300)):
        word = (word * 7 + rng.choice([1, 2, 3])) % 200
        out.append(f"W{word}")
    return " ".join(out)


def test_scores(spark):
    rng = random.Random(5)
    rows = [(i, made_up_prose(rng)) for i in range(400)] + [(400, None), (401, ""), (402, "never seen"), (403, "never seen")]
    df = spark.createDataFrame([(i, t, i % 5 != 0 and i < 400) for i, t in rows], "doc_id long, text string, learn boolean").repartition(5)
    got = {r.doc_id: r for r in score_texts(df, "learn").collect()}
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 and i < 400 for w in ws)
    pairs = Counter(p for i, ws in tokens.items() if i % 5 and i < 400 for p in zip([None, *ws], ws))
    n, v = sum(counts.values()), len(counts)
    mass = lambda a: MASS * math.sqrt(counts[a] + 1)
    p = lambda a, b: (pairs[a, b] + mass(a) * (counts[b] + 1) / (n + v + 1)) / (counts[a] + mass(a))
    assert len(got) == len(rows)
    for i, ws in tokens.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (not (i % 5 and i < 400), len(ws), sum(w in counts for w in ws), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert r.score < 0 and math.isclose(r.score, sum(math.log10(p(a, b)) for a, b in zip([None, *ws], ws)), rel_tol=1e-5)
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_empty_tables(spark):
    schema = "doc_id long, text string"
    assert score_texts(spark.createDataFrame([], schema), "true").collect() == []
    (row,) = score_texts(spark.createDataFrame([(1, "a b")], schema), "false").collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_a_bigram_met_once_counts(spark):
    rows = [(1, "red fox", True), (2, "old owl", True), (3, "red fox", False), (4, "red owl", False)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert got[3] > got[4]


def test_many_slices_and_shards(spark, monkeypatch):
    monkeypatch.setattr("clickpath.llm.language_model.SLICE_TEXT", 5_000)
    monkeypatch.setattr("clickpath.llm.pieces.SHARD_BYTES", 5_000)
    test_scores(spark)


def test_repeated_ids_clashing_columns_and_a_long_text(spark):
    """Rows are scored one by one, whatever their ids and other columns."""
    long = "word " * 500_000
    rows = [(1, long, 0.5), (1, "red fox", 0.5), (None, "red fox", 0.5), (None, None, 0.5)]
    got = score_texts(spark.createDataFrame(rows, "doc_id int, text string, score double"), "doc_id = 1").collect()
    assert sorted((r.doc_id is None, r.held_out, r.n_tokens) for r in got) == [(False, False, 3), (False, False, 500_001), (True, True, 1), (True, True, 3)]
