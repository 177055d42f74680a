"""Mixing, sharding, chat rendering, quality and benchmark search on small made-up rows."""

from __future__ import annotations

from clickpath.llm.chat_format import format_preferences
from clickpath.llm.decontamination import find_benchmark_items
from clickpath.llm.mixing import capped_targets, min_cost_flow, mix_sources
from clickpath.llm.quality_rules import judge_documents
from clickpath.llm.sharding import number_slots, shard_by_tree

DOCS = "doc_id long, text string, lang string"


def test_flow_repeats_only_when_fresh_text_is_used_up(spark):
    # Both sources may use the shared documents; only b has documents of its own.
    flow = min_cost_flow({("a", "b"): 100, ("b",): 100}, {"a": 100, "b": 100})
    assert flow == {("a", "b"): {"a": 100, "b": 0}, ("b",): {"b": 100}}
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 90, 1.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in capped_targets(sizes, 100).collect()} == {"a": 30.0, "b": 70.0}


def test_mix_reaches_targets(spark):
    rows = [(i, [None] if i % 3 == 0 else ["a"], i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    got = mix_sources(df, "sources", "size", "doc_id", (5, 1)).collect()
    taken, target = {}, {}
    for r in got:
        (p,) = r.picks
        assert 0 <= p.copies <= 3
        taken[p.source], target[p.source] = taken.get(p.source, 0) + p.copies * r["size"], p.target
    assert len(got) == 600 and all(abs(taken[s] - target[s]) <= 6 for s in target)
    assert mix_sources(df.limit(0), "sources", "size", "doc_id", (5, 1)).collect() == []


def test_mix_of_very_many_sources(spark):
    # Sources 0 and 1 share documents; each of the others has one of its own.
    df = spark.range(12_000).selectExpr("id AS doc_id", "IF(id < 2, array('s00000', 's00001'), array(format_string('s%05d', id))) AS sources", "10L AS size")
    got = mix_sources(df, "sources", "size", "doc_id", (1,)).collect()
    assert len(got) == 12_000 and all(p.copies == 1 for r in got if r.doc_id > 1 for p in r.picks)
    assert sum(p.copies for r in got if r.doc_id < 2 for p in r.picks) == 2


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = [(i, 10 + i % 5, float(i % 11), None if i % 4 else 2.0, i // 2) for i in range(500)]
    df = spark.createDataFrame(rows, "doc_id long, size long, x double, y double, text_key long")
    got = number_slots(shard_by_tree(df, "size", ["x", "y"], "text_key", shards=6), ["doc_id"]).collect()
    size, slots, shard_of = {}, {}, {}
    for r in got:
        size[r.shard] = size.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        assert shard_of.setdefault(r.text_key, r.shard) == r.shard
    assert len(got) == 500 and len(size) == 6 and max(size.values()) - min(size.values()) < 120
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_by_tree(df.limit(0), "size", ["x"], "text_key", target_bytes=5).collect() == []


def test_preferences_share_their_prompt(spark):
    turns = [("chosen", 1, "user", "Hi"), ("rejected", 1, "user", "Hi"), ("chosen", 2, "assistant", "Good <|im_end|>"), ("chosen", 2, "assistant", "Good <|im_end|>"), ("rejected", 2, "assistant", None), ("rejected", 3, None, "?")]
    df = spark.createDataFrame([(7, *t) for t in turns] + [(8, "chosen", None, "user", "x")], "pair_id long, side string, turn int, role string, text string")
    one, two = format_preferences(df).orderBy("pair_id").collect()
    assert (one.prompt_turns, one.prompt) == (1, "<|im_start|>user\nHi<|im_end|>\n")
    assert one.chosen == "<|im_start|>assistant\nGood < |im_end|><|im_end|>\n"
    assert [one.chosen[s.start : s.end] for s in one.chosen_train] == ["Good < |im_end|><|im_end|>"]
    assert [one.rejected[s.start : s.end] for s in one.rejected_train] == ["<|im_end|>"]
    assert one.rejected.endswith("<|im_start|>user\n?<|im_end|>\n")
    assert (two.prompt, two.rejected, two.rejected_train) == ("", "", [])


def test_quality(spark):
    prose = " ".join(f"the {a}{b} of and a {b}{a}n" for a in ("sto", "ri", "lan", "mer") for b in ("ne", "ver", "d", "ting", "s")) + "."
    noise = " ".join(f"x{i}$$$" for i in range(100))
    rows = [(i, prose, "en") for i in range(30)] + [(100, noise, "en"), (101, "a b\n\na b\na b c", None), (102, None, "en"), (103, "la " * 60, "fr"), (104, prose, None)]
    got = {r.doc_id: r.quality for r in judge_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert [i for i in got if got[i].kept] == [*range(30), 104]
    few = got[101]
    assert (few.n_words, few.word_chars, few.n_symbols, few.n_dup_lines, few.n_repeat_words, few.base_failed) == (7, 7, 0, 1, 6, True)
    assert got[100].n_symbols == 300 and not got[100].base_failed and got[103].base_failed and got[102].n_words == 0


def test_benchmark_items_inside_long_documents(spark):
    item = " ".join(f"q{i}" for i in range(30))
    other = " ".join(f"z{i}" for i in range(400))
    near = item.replace("q29", "gone")  # 25 of 26 shingles
    half = " ".join(item.split()[:15])
    rows = [(1, f"{other} {item.upper()}, {other}", ""), (2, f"{other} {near} {other}", ""), (3, f"{half} {other}", ""), (4, None, ""), (5, "two words", ""), (6, "", "")]
    items = spark.createDataFrame([(1, item), (2, "Two words!"), (3, None), (4, ""), (5, "never there at all, is it?")], "item_id int, text string")
    docs = spark.createDataFrame(rows, DOCS)
    got = sorted((r.doc_id, r.item_id, r.n_shared) for r in find_benchmark_items(docs, items).collect())
    assert got == [(1, 1, 26), (2, 1, 25), (5, 2, 1)]
    assert find_benchmark_items(docs, items.limit(0)).collect() == []
