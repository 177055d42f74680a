"""The filter audit equals applying the filters one after another, and its counts equal plain string functions."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from clickpath.llm.filter_audit import audit_filters, first_words, measure_texts

RULES = {"A": "n_words < 5", "B": "100 * n_distinct_words < 80 * n_words", "D": "n_symbols > 0"}
LOST = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


def split(text):
    """Words between ASCII white space only."""
    for c in "\t\n\v\f\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def made_up_texts(seed, n=300):
    """Random words of all UTF-8 lengths with repeats, symbols, capitals and odd white space."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aBcdé中😀$# ") for _ in range(rng.randint(1, 4)))
    texts = [rng.choice([" ", "\n", "\v ", "\t"]).join(word() for _ in range(rng.choice([0, 1, 3, 6, 40]))) for _ in range(n)]
    return texts + ["", " ", "\n a", "b ", None, "word " * 300_000, *texts[:40], *texts[:20]]


def test_counts_equal_string_functions(spark):
    texts = made_up_texts(1)
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    got = measure_texts(spark.createDataFrame(rows, "doc_id long, text string, n_words int").repartition(3)).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        words = split(text)
        capitals, symbols = (sum(c in kind for c in text) for kind in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "#$%&*|"))
        assert (r.n_words, r.n_distinct_words, r.n_capitals, r.n_code_points, r.n_symbols) == (len(words), len(set(words)), capitals, len(text), symbols)


def test_equal_fingerprints_do_not_merge_words(monkeypatch):
    monkeypatch.setattr("clickpath.llm.filter_audit.mix", lambda codes: np.zeros_like(codes))
    data = np.frombuffer(b"ab cd ab ef cd ab", np.uint8)
    starts = np.arange(0, 17, 3)
    assert first_words(data, starts, starts + 2, np.zeros(6, np.int64)).tolist() == [True, True, False, True, False, False]


def test_audit_equals_applying_the_filters_in_turn(spark):
    rng = random.Random(3)
    rows = [(i, t, rng.choice(["de", "en", None]), True) for i, t in enumerate(made_up_texts(2))]
    rng.shuffle(rows)
    labels = [(r[0], rng.choice([0, 1, None]), rng.choice([0, 1])) for r in rows[::2]] + [(None, 1, 1), (rows[0][0], 1, 1), (10**6, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, good_lost boolean").repartition(4)
    found = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), RULES, "E", LOST).collect()

    first = {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(t or "", i)
    failing = {}
    for i, t, *_ in rows:
        words = split(t or "")
        tests = {"A": len(words) < 5, "B": 100 * len(set(words)) < 80 * len(words), "D": any(c in (t or "") for c in "#$%&*|"), "E": first[t or ""] < i}
        failing[i] = {k for k, v in tests.items() if v}
    marked = [{i for i, *m in labels if m[k] == 1} for k in (0, 1)]
    want, removed_in_all = {}, {}
    for part in ("de", "en", ""):
        for order in permutations("ABDE"):
            left = gone = {i for i, _, lang, _ in rows if (lang or "") == part}
            gone = set()
            for step, letter in enumerate(order, 1):
                hit = {i for i in left if letter in failing[i]}
                redundant = sum(letter in failing[i] for i in gone)
                only = sum(failing[i] == {letter} for i in left | gone)
                left, gone = left - hit, gone | hit
                want[part, "".join(order), step] = [len(left), len(hit), redundant, only, *(len(hit & m) for m in marked)]
                removed_in_all[part, letter] = removed_in_all.get((part, letter), 0) + len(hit)
    assert len(found) == len(want) == 3 * 24 * 4
    for r in found:
        assert list(r[3:9]) == want[r.part, r.filter_order, r.step]
        assert r.shapley == removed_in_all[r.part, r.filter_order[r.step - 1]]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"), RULES, "E", LOST).collect() == []
