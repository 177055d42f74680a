"""Remove long strings that an earlier document already holds, by depth-limited suffix sorting.

Two suffixes share their first ``threshold`` bytes exactly when a sort of the
suffixes by those bytes puts them in one group. Nothing beyond the threshold is
ever compared, so the sort stops there: it goes digit by digit from the most
significant one, and after each pass only suffixes that still have company go
on. The groups left after the last pass are the repeated windows.

The suffixes of the whole corpus are first dealt to shards (see ``pieces``),
so every group lies in one shard of bounded size. Most pieces of text in a shard have only
a few bytes in common with others. They are left out before the sort (``may_repeat``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from clickpath.llm.pieces import Units, remove_repeats
from clickpath.llm.textarrays import BYTE_CODES, RunningCodes, gather, inside_texts

# Bytes of one digit; a digit is held as its 64-bit fingerprint.
DIGIT = 25
GRAM_BYTES = 12


def may_repeat(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, threshold: int, gram: int) -> np.ndarray:
    """For each text of a shard, whether it may share a window with a text of another id; no such text is missed.

    All windows of a text hold the same least gram, and equal windows hold it at the same places. A window has ``threshold``
    less ``gram`` bytes around it, so at least half of them lie on one side. Equal windows therefore agree in the gram and
    that many bytes before or after it.
    """
    keep = np.zeros(len(ids), dtype=bool)
    if not len(ids):
        return keep
    side = (threshold - gram + 1) // 2
    codes = RunningCodes(BYTE_CODES[data])
    grams = codes.every(gram)
    for i in range(1, gram):  # grams that would run into the next text
        grams[offsets[1:-1] - i] = np.iinfo(np.uint64).max
    least = np.minimum.reduceat(grams, offsets[:-1])
    places = np.flatnonzero(grams == np.repeat(least, np.diff(offsets))[: len(grams)])
    owner = np.searchsorted(offsets, places, "right") - 1
    before, after = places - side, places + gram + side
    for inside, start, end in ((before >= offsets[owner], before, places + gram), (after <= offsets[owner + 1], places, after)):
        text = owner[inside]
        key = codes.between(start[inside], end[inside])
        order = np.argsort(key)
        text, key = text[order], key[order]
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if len(heads):
            several = np.minimum.reduceat(ids[text], heads) != np.maximum.reduceat(ids[text], heads)
            keep[text[np.repeat(several, np.diff(np.append(heads, len(key))))]] = True
    return keep


def repeated_suffixes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, threshold: int) -> np.ndarray:
    """For each window of ``threshold`` bytes, whether a text with a smaller id has it too."""
    starts = np.flatnonzero(inside_texts(offsets, threshold))
    flags = np.zeros(len(starts), dtype=bool)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    codes = RunningCodes(BYTE_CODES[data])
    done = 0
    while done < threshold and len(rows):
        width = min(DIGIT, threshold - done)
        digit = codes.between(starts[rows] + done, starts[rows] + done + width)
        order = np.lexsort((digit, group)) if done else np.argsort(digit)
        digit, group = digit[order], group[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (digit[1:] != digit[:-1]) | (group[1:] != group[:-1])
        shared = ~(new & np.append(new[1:], True))
        rows, group = rows[order[shared]], np.cumsum(new)[shared]
        done += width
    if len(rows):
        owner = ids[np.searchsorted(offsets, starts[rows], "right") - 1]
        heads = np.append(True, group[1:] != group[:-1])
        flags[rows] = owner > np.minimum.reduceat(owner, np.flatnonzero(heads))[np.cumsum(heads) - 1]
    return flags


def remove_repeated_strings(docs: DataFrame, threshold: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every document the bytes of each string that starts in an earlier one too.

    A byte goes when some ``threshold`` bytes around it, in the same document,
    also start in a document with a smaller id. Strings are judged on the texts as
    given, not on what is left of them.

    Returns the id, n_units (bytes of the text), spans (removed runs as
    start and end byte) and kept (the bytes left, as binary since a cut may
    split a character). Null texts count as empty and keep nothing; a null
    id counts as the smallest. Ids should be unique: rows that repeat an id
    are one document for the search, and equal ones get equal results. Texts
    shorter than the threshold stay whole. Other columns are not read.
    """
    units = Units(words=False, window=threshold, gram=min(GRAM_BYTES, threshold))

    def find(data, offsets, ids):
        keep, size = may_repeat(data, offsets, ids, threshold, units.gram), np.diff(offsets)
        kept = gather(data, offsets[:-1][keep], size[keep])
        flags = np.zeros(int((size - threshold + 1).sum()), dtype=bool)
        flags[np.repeat(keep, size - threshold + 1)] = repeated_suffixes(kept, np.append(0, np.cumsum(size[keep])), ids[keep], threshold)
        return flags

    return remove_repeats(docs, units, find, doc_id, text)
