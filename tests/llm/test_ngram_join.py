"""The Jaccard join equals a comparison of all pairs on made-up texts around the threshold."""

from __future__ import annotations

import random

import pytest

from clickpath.llm import ngram_join


def shingles(text):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copies(seed):
    rng = random.Random(seed)
    prose = lambda n: [f"w{rng.randint(0, 3000)}" for _ in range(n)]
    passage, texts = prose(60), []
    for size in (1, 3, 5, 9, 18, 22, 24, 27, 40, 90, 300):
        base = prose(size)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 35))):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts.append(copy + prose(rng.randint(0, max(1, size // 12))))
    texts += [prose(150) + passage + prose(100) for _ in range(15)] + [["A", "b"] * 60, ["a", "B"] * 70]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(900, None), (901, " \n"), (902, ""), (903, " ".join(texts[-3]).upper())]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,block", [(1, 1000), (2, 5)])
def test_equals_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", block)
    rows = near_copies(seed)
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(df).collect()}
    assert got == brute(rows)
    assert len({c for _, c in got.values()}) < len(rows) - 40


def test_similar_documents_are_linked_few_times(spark):
    """Links follow the documents, however many keys they share and over however many shards these are spread."""
    rng = random.Random(4)
    texts = []
    for _ in range(10):
        base = [f"w{rng.randint(0, 3000)}" for _ in range(400)]
        texts += [" ".join(base[:at] + ["new"] + base[at + 1 :]) for at in range(0, 400, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert len(ngram_join.candidate_links(docs, "doc_id", "text", 5, 40).collect()) <= 4 * len(texts)


@pytest.mark.parametrize("shard_bytes", [200, 5_000])
def test_repeated_ids_long_texts_and_many_shards(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr("clickpath.llm.pieces.SHARD_BYTES", shard_bytes)
    rows = near_copies(3)
    long = " ".join(f"w{i % 40_007}" for i in range(120_000))
    rows += [(2000, long), (2001, long + " more"), (2002, long), (2002, long)]
    df = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, text string").repartition(6)
    got = ngram_join.jaccard_components(df).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)


def test_empty_table(spark):
    assert ngram_join.jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
