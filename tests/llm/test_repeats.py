"""Removal of repeated strings and passages equals a brute-force search on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickpath.llm.pieces import Units, cut_pieces
from clickpath.llm.phrase_dedup import remove_repeated_passages
from clickpath.llm.suffix_dedup import may_repeat, remove_repeated_strings


def brute(texts, width, words):
    """{id: (units, removed flags, kept)} straight from the definition."""
    units = {i: (t or "").encode().split() if words else (t or "").encode() for i, t in texts}
    first = {}
    for i in sorted(units):
        for p in range(len(units[i]) - width + 1):
            w = units[i][p : p + width]
            first.setdefault(tuple(w) if words else w, i)
    out = {}
    for i, u in units.items():
        gone = [False] * len(u)
        for p in range(len(u) - width + 1):
            w = u[p : p + width]
            if first[tuple(w) if words else w] < i:
                gone[p : p + width] = [True] * width
        left = [x for x, g in zip(u, gone, strict=True) if not g]
        out[i] = (len(u), gone, b" ".join(left) if words else bytes(left))
    return out


def made_up_texts(seed):
    """Random words with copied passages, whole copies, tiny alphabets, empty and null texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdéß中") for _ in range(rng.randint(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    passage, line = prose(75), prose(50)
    texts = [prose(rng.randint(0, 260)) for _ in range(40)]
    for t in texts[::3]:
        at = rng.randint(0, len(t))
        t[at:at] = passage[rng.randint(0, 20) :]
    for t in texts[::4]:
        t[0:0] = line
        t += line
    texts += [list(texts[0]), list(texts[5]), texts[3][:60], ["a"] * 300, ["a"] * 200, ["a", "b"] * 90]
    rows = [(i, rng.choice([" ", "\n", " \t"]).join(t)) for i, t in enumerate(texts)]
    rows += [(1000, None), (1001, ""), (1002, " \n "), (-5, rows[0][1])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("words,remove,width", [(False, remove_repeated_strings, 50), (True, remove_repeated_passages, 50), (True, remove_repeated_passages, 5)])
def test_equals_brute_force(spark, seed, words, remove, width):
    rows = made_up_texts(seed)
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    want = brute(rows, width, words)
    got = remove(df, width).collect()
    assert len(got) == len(rows)
    for r in got:
        n, gone, kept = want[r.doc_id]
        mine = [False] * n
        for s in r.spans:
            assert not any(mine[max(0, s.start - 1) : s.end + 1])
            mine[s.start : s.end] = [True] * (s.end - s.start)
        assert (r.n_units, mine, bytes(r.kept)) == (n, gone, kept)


@pytest.mark.parametrize("remove", [remove_repeated_strings, remove_repeated_passages])
def test_empty_table_and_null_ids(spark, remove):
    schema = "doc_id int, text string"
    assert remove(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(f"w{i}" for i in range(60))
    rows = remove(spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], schema)).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, len(r.kept)) for r in rows) == [(False, 1, 0), (False, 1, 0), (False, 2, 0), (True, 0, len(text))]


def test_pieces_of_text_travel_small(spark):
    # Sentences of random words, made up for the test.
    dice = random.Random(5)
    words = ["".join(dice.choices("etaoinshrdlucm", k=dice.randint(2, 9))) for _ in range(2000)]
    texts = [(i, " ".join(dice.choices(words, k=300))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    sent = cut_pieces(docs, "doc_id", "text", Units(words=False, window=50, gram=12), 1)
    share = sum(len(r.payload) for r in sent.collect()) / sum(len(t) for _, t in texts)
    assert share < 0.7


def test_only_texts_with_more_than_a_phrase_in_common_are_searched():
    # Random letters, made up for the test. All texts hold one phrase; the last two have a whole window in common.
    dice = random.Random(3)
    letters = lambda n: bytes(dice.choices(range(97, 123), k=n))
    phrase, window = letters(20), letters(50)
    texts = [letters(30) + phrase + letters(30) for _ in range(20)] + [window, window]
    offsets = np.append(0, np.cumsum([len(t) for t in texts]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert may_repeat(data, offsets, np.arange(22), 50, 12).tolist() == [False] * 20 + [True] * 2
    assert not may_repeat(data, offsets, np.zeros(22, np.int64), 50, 12).any()
    assert not len(may_repeat(data[:0], offsets[:1], np.zeros(0, np.int64), 50, 12))
