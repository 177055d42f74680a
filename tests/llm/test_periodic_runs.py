"""Runs found by Lyndon words equal a search of all periods, on made-up texts."""

from __future__ import annotations

import random

import pytest

from clickpath.llm.periodic_runs import find_runs, lyndon_lengths


def brute_runs(words, least):
    """Every maximal stretch whose smallest period fits twice, by trying all periods."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = max(end, start) + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def brute_lyndon(ranks, i):
    """The longest word at i that is smaller than all of its proper suffixes."""
    best = 0
    for j in range(i + 1, len(ranks) + 1):
        word = ranks[i:j]
        if 0 in word:
            break
        if all(word < word[k:] for k in range(1, len(word))):
            best = j - i
    return best


@pytest.mark.parametrize("seed", range(20))
def test_lyndon_lengths_equal_brute_force(seed):
    rng = random.Random(seed)
    ranks = [rng.randint(0 if rng.random() < 0.1 else 1, rng.choice([2, 3, 6])) for _ in range(60)] + [0]
    assert lyndon_lengths(ranks) == [brute_lyndon(ranks, i) for i in range(len(ranks))]


def made_up_words(rng):
    """Random words with planted repetitions of all kinds."""
    alphabet = [f"{c}é" if c == "b" else c for c in "abcdefgh"[: rng.choice([1, 2, 3, 8])]]
    words = [rng.choice(alphabet) for _ in range(rng.randint(0, 80))]
    for _ in range(rng.randint(0, 3)):
        root = [rng.choice(alphabet) for _ in range(rng.randint(1, 9))]
        at = rng.randint(0, len(words))
        words[at:at] = (root * 6)[: rng.randint(len(root), 6 * len(root))]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_brute_force(spark, least):
    rng = random.Random(least)
    rows = [(i, rng.choice([" ", " \n", "\t"]).join(made_up_words(rng)), "x") for i in range(150)]
    rows += [(200, None, "x"), (201, "", "x"), (202, " \n ", "x"), (None, "a " * 40, "x"), (5, "a b " * 20, None)]
    rows += [(203, " ".join(f"w{i % 1999}" for i in range(400_000)), "x")]  # one very long text
    df = spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(4)
    got = find_runs(df, least).collect()
    assert len(got) == len(rows)
    texts = {}
    for i, text, _ in rows:
        texts.setdefault(i, []).append(text)
    for r in got:
        runs = [(x.start, x.period, x.length) for x in r.runs]
        if r.doc_id == 203:
            assert runs == [(0, 1999, 400_000)] and r.collapsed == " ".join(f"w{i}" for i in range(1999))
            continue
        fits = []
        for text in texts[r.doc_id]:
            words = (text or "").split()
            want = brute_runs(words, least)
            gone = {i for s, p, n in want for i in range(s + p, s + n)}
            fits.append((want, " ".join(w for i, w in enumerate(words) if i not in gone)))
        assert (runs, r.collapsed) in fits


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []
