"""Find words that repeat periodically: every run of each text, and the text without its repetitions.

A run is a stretch of words with a period, at least two periods long, that no neighbouring word extends. Each run
holds a Lyndon word of its period's length (smaller than all of its rotations) under one of two opposite orders of the words, and that word
is the longest Lyndon word where it starts. So the runs of a text follow from its two Lyndon arrays:

1. ``lyndon_lengths`` sorts the places of a text into groups as Baier's suffix sorter does in its first phase. When a
   group is taken, its common prefix is the longest Lyndon word of its places.
2. Each of these words is extended to both sides for as long as the words one period apart are equal (longest common
   extensions, by fingerprints of ranges). If that reaches two periods, it is a run.

Any order of the words will do, so they are ordered by their fingerprints. Only stretches made of word sequences that
occur twice in the text can hold a run; the rest is left out beforehand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.textarrays import BYTE_CODES, RunningCodes, inside_texts, mix, text_slices, word_bounds

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; 0 where the rank is 0.

    Rank 0 marks the ends of texts, which no word crosses; the last rank must be 0. Groups are taken from the highest to the
    lowest. The places left of a taken group's places, which the group's prefix now extends, move up to
    a new group right above their old one: the more copies of the prefix follow, the higher.
    """
    n, top = len(ranks), max(ranks)
    group = list(ranks)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    above, below = list(range(1, top + 2)), list(range(-1, top))
    # Places whose groups are yet to come, as a list linked both ways.
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))
    lengths = [0] * n
    current = top
    while current:
        followed: dict[int, int] = {}
        for i in members[current]:
            if group[i] != current:
                continue
            before, after = left[i], right[i]
            lengths[i] = after - i
            right[before], left[after] = after, before
            if group[before]:
                followed[before] = followed.get(before, 0) + 1
        if followed:
            copies = set(followed.values())
            for count in sorted(copies, reverse=True):
                raised: dict[int, int] = {}
                for i, times in followed.items():
                    if times != count:
                        continue
                    old = group[i]
                    new = raised.get(old)
                    if new is None:
                        new = raised[old] = len(members)
                        members.append([])
                        higher = above[old]
                        above.append(higher)
                        below.append(old)
                        above[old] = new
                        below[higher] = new
                    group[i] = new
                    members[new].append(i)
        current = below[current]
    return lengths


def common_extension(codes: RunningCodes, first: np.ndarray, second: np.ndarray, step: int, longest: int) -> np.ndarray:
    """How many codes are equal from two places on, to the right (``step`` 1) or to the left (-1), the place itself excluded there."""
    reach = np.zeros(len(first), dtype=np.int64)
    size = len(codes.sums) - 1
    for bit in reversed(range(int(longest).bit_length())):
        more = reach + (1 << bit)
        if step > 0:
            inside = np.flatnonzero(np.maximum(first, second) + more <= size)
            sides = [(at[inside] + reach[inside], at[inside] + more[inside]) for at in (first, second)]
        else:
            inside = np.flatnonzero(np.minimum(first, second) - more >= 0)
            sides = [(at[inside] - more[inside], at[inside] - reach[inside]) for at in (first, second)]
        same = inside[codes.between(*sides[0]) == codes.between(*sides[1])]
        reach[same] = more[same]
    return reach


def repeated_stretches(words: np.ndarray, at: np.ndarray, width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches of ``least`` words covered by sequences of ``width`` words that occur twice in their text."""
    starts = np.flatnonzero(inside_texts(at, width)) if len(words) else np.zeros(0, np.int64)
    text = np.searchsorted(at, starts, "right") - 1
    keys = mix(RunningCodes(words).every(width)[starts] + text.astype(np.uint64) * _STEP)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(starts), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, starts[again], 1)
    np.subtract.at(covered, starts[again] + width, 1)
    inside = np.cumsum(covered[:-1]) > 0
    edge = np.zeros(len(words) + 1, dtype=bool)
    edge[at] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
    long = last - first >= least
    return first[long], last[long]


def runs_of(words: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run of ``least`` words in the texts, by start and period."""
    none = np.zeros(0, np.int64)
    # A run of this length holds a sequence of half as many words and the same again one period later.
    first, last = repeated_stretches(words, at, (least + 1) // 2, least)
    if not len(first):
        return none, none, none
    # The stretches one after another, each followed by an end that equals nothing else.
    size = last - first + 1
    base = np.concatenate(([0], np.cumsum(size)))
    place = np.repeat(first - base[:-1], size) + np.arange(base[-1])
    ends = base[1:] - 1
    real = np.ones(base[-1], dtype=bool)
    real[ends] = False
    codes = mix(ends[np.searchsorted(ends, np.arange(base[-1]))].astype(np.uint64) * _STEP)
    codes[real] = words[place[real]]
    ranks = np.zeros(base[-1], dtype=np.int64)
    ranks[real] = np.unique(codes[real], return_inverse=True)[1] + 1
    opposite = np.where(real, ranks.max() + 1 - ranks, 0)
    running = RunningCodes(codes)
    found = []
    for order in (ranks, opposite):
        period = np.array(lyndon_lengths(order.tolist()))
        root = np.flatnonzero(real)
        root = root[(codes[root] == codes[root + period[root]]) | (codes[root - 1] == codes[root + period[root] - 1])]
        period = period[root]
        right = common_extension(running, root, root + period, 1, size.max())
        back = common_extension(running, root, root + period, -1, size.max())
        length = back + period + right
        run = length >= np.maximum(least, 2 * period)
        found.append(np.stack((place[root[run]] - back[run], period[run], length[run])))
    start, period, length = np.unique(np.concatenate(found, axis=1), axis=1)
    return start, length, period


def kept_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, keep: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    words = np.flatnonzero(keep)
    text = np.searchsorted(at, words, "right") - 1
    inner = np.zeros(len(words), dtype=bool)  # words with another one after them
    inner[:-1] = text[1:] == text[:-1]
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts[words]] += 1
    change[ends[words]] -= 1
    stays = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    spaces = ends[words[inner]]
    stays[spaces] = True
    out = data.copy()
    out[spaces] = 32
    place = np.concatenate(([0], np.cumsum(stays)))[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(place), pa.py_buffer(out[stays])])


def find_runs(docs: DataFrame, min_length: int = 12, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's runs of ``min_length`` words or more, and the text with one period of each left.

    Returns the id, runs (array of start, length and period in words, by start and then period) and collapsed: the
    words that no run holds after its first period, joined by one space. Words are compared as they are. Texts that
    are null or without words have no runs and an empty text. Each row stands for itself, so ids may repeat or be null.
    A text is never cut, however long; it needs about 100 bytes of memory for each byte.
    """
    if min_length < 2:
        raise ValueError("a run has two words at least")

    def run(batches):
        for rows, data, offsets in text_slices(batches):
            starts, ends, at = word_bounds(data, offsets)
            words = RunningCodes(BYTE_CODES[data]).between(starts, ends)
            start, length, period = runs_of(words, at, min_length)
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.subtract.at(change, start + length, 1)
            keep = np.cumsum(change[:-1]) == 0
            owner = np.searchsorted(at, start, "right") - 1
            fields = [pa.array(x, pa.int64()) for x in (start - at[owner], length, period)]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(len(offsets))), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN))
            )
            yield pa.RecordBatch.from_arrays([rows.column(0), lists, kept_texts(data, starts, ends, at, keep, offsets)], [doc_id, "runs", "collapsed"])

    schema = f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(run, schema)
