"""Each stage of the corpus pipeline decides on every document and keeps odd rows and columns intact."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

CLASHING = ["quality", "copy", "copies", "shard", "_size", "picks", "id", "node"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
STAGES = dict(pipeline.STAGES)


def sentence(rng, n):
    """Made-up English of common and rare words."""
    common = "the of and to in is that it was for on are as with they at be this have from".split()
    return " ".join(rng.choice(common) if rng.random() < 0.45 else rng.choice(["house", "river", "garden", "window", "market", "winter", "letter"]) + "s" * rng.randint(0, 1) for _ in range(n))


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """Documents with nulls, repeated rows and ids, an empty and a long text, near copies and a leaked benchmark item."""
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = " ".join(f"question{i}" for i in range(30))
    texts = [sentence(rng, 120) for _ in range(60)]
    texts += [texts[0], texts[1] + " more", sentence(rng, 60) + " " + item, "we say tiny phrase here " + sentence(rng, 80), "", None, "a b", sentence(rng, 60_000)]
    rows = [(i, t, rng.choice(["en", None]), rng.choice(["https://one.example", "https://two.example", None]), 1, *[f"{c}{i}" for c in CLASHING]) for i, t in enumerate(texts)]
    rows += [rows[5], (None, *rows[6][1:]), (None, *rows[7][1:])]
    items = [(1, item), (2, "tiny phrase"), (3, None), (4, "")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame(rows, SCHEMA).repartition(4), folder, rows


def apply(spark, world, name):
    """The stage's rows, each checked to be one of the given ones with all of its columns."""
    docs, folder, rows = world
    found = STAGES[name](spark, docs, folder)
    columns = [c for c in docs.columns if name != "sharding" or c != "shard"]
    assert found.columns == (docs.columns if name != "sharding" else [*columns, "shard"])
    at = [docs.columns.index(c) for c in columns]
    got = [tuple(r[: len(columns)]) for r in found.collect()]
    assert set(got) <= {tuple(r[i] for i in at) for r in rows}
    return found, got


def test_quality_rules(spark, world):
    _, got = apply(spark, world, "quality rules")
    ids = [r[0] for r in got]
    assert not {64, 65, 66} & set(ids) and ids.count(5) == 2 and ids.count(None) == 2 and len(ids) > 60


def test_near_copies(spark, world):
    _, got = apply(spark, world, "near copies")
    ids = [r[0] for r in got]
    assert not {60, 61} & set(ids) and {0, 1, 62, 63, 64, 65, 66, 67} <= set(ids)


def test_benchmark_decontamination(spark, world):
    _, got = apply(spark, world, "benchmark decontamination")
    assert sorted({r[0] for r in world[2]} - {r[0] for r in got}, key=str) == [62, 63]
    assert len(got) == len(world[2]) - 2


def test_source_mixing(spark, world):
    _, got = apply(spark, world, "source mixing")
    words = lambda rows: sum(len((r[1] or "").split()) for r in rows)
    assert max(got.count(r) for r in set(got)) <= 6  # three times, and one row is there twice
    assert 0.5 * words(world[2]) < words(got) < 1.5 * words(world[2])


def test_sharding(spark, world, monkeypatch):
    monkeypatch.setattr(pipeline, "SHARD_BYTES", 20_000)
    found, got = apply(spark, world, "sharding")
    assert len(got) == len(world[2])
    shard_of = {}
    for r in found.select("text", "shard").collect():
        assert shard_of.setdefault(r.text or "", r.shard) == r.shard
    assert len(set(shard_of.values())) > 5


@pytest.mark.parametrize("name", STAGES)
def test_empty_table(spark, world, name):
    docs, folder, _ = world
    assert STAGES[name](spark, docs.limit(0), folder).collect() == []
