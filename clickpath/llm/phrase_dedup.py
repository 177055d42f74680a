"""Remove passages that an earlier document already holds, located with Aho-Corasick automata.

Every passage of ``window`` words holds a short phrase that is chosen by the
passage's content alone. In each shard (see ``pieces``), the phrases met in two or
more documents are the recurring ones; they are compiled into one automaton, and
all texts of the shard stream through it. Where it finds nothing, nothing
recurs. Around each occurrence the passages are compared exactly, in line with
the phrase, to tell which of them an earlier document has.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from clickpath.llm.pieces import Units, remove_repeats
from clickpath.llm.textarrays import BYTE_CODES, gather, inside_texts, range_codes, sliding_min, windows, word_bounds

PHRASE_WORDS = 8


def recurring_phrases(codes: np.ndarray, at: np.ndarray, ids: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """First word of one occurrence of every chosen phrase that two or more documents hold.

    All windows of one text of a shard choose the same phrase.
    """
    grams = windows(codes, phrase)
    full = np.flatnonzero(np.diff(at) >= window)
    first = at[full]
    chosen = sliding_min(grams, window - phrase + 1)[first]
    order = np.lexsort((ids[full], chosen))
    heads = np.flatnonzero(np.append(True, chosen[order][1:] != chosen[order][:-1]))
    tails = np.append(heads[1:], len(order)) - 1
    owner = ids[full][order]
    keep = order[heads[owner[heads] != owner[tails]]]
    lengths = np.full(len(keep), window - phrase + 1)
    same = gather(grams, first[keep], lengths) == np.repeat(chosen[keep], lengths)
    return first[keep] + np.argmax(same.reshape(len(keep), window - phrase + 1), axis=1)


def repeated_passages(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For each window of words, whether a text with a smaller id has it too."""
    starts, ends, at = word_bounds(data, offsets)
    codes = range_codes(BYTE_CODES[data], starts, ends)
    valid = inside_texts(at, window)
    again = np.zeros(len(codes), dtype=bool)
    firsts = recurring_phrases(codes, at, ids, window, phrase) if valid.any() else ()
    if not len(firsts):
        return again[valid]

    # All words with one space after each. Latin-1 gives every byte one character.
    lengths = ends - starts + 1
    stops = np.cumsum(lengths)
    line = gather(np.append(data, np.uint8(32)), starts, lengths)
    line[stops - 1] = 32
    line = line.tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton()
    for first in firsts.tolist():
        automaton.add_word(" " + line[stops[first] - lengths[first] : stops[first + phrase - 1]], first)
    automaton.make_automaton()
    found = np.fromiter((end for end, _ in automaton.iter(" " + line)), dtype=np.int64)
    found = np.searchsorted(stops, found) - phrase + 1

    # Windows around an occurrence are compared exactly; one that spans two texts is none.
    near = np.zeros(len(codes) + 1, dtype=np.int32)
    np.add.at(near, np.maximum(found - (window - phrase), 0), 1)
    np.subtract.at(near, found + 1, 1)
    places = np.flatnonzero((np.cumsum(near[:-1]) > 0) & valid)
    passages = windows(codes, window)[places]
    owner = ids[np.searchsorted(at, places, "right") - 1]
    order = np.argsort(passages)
    heads = np.append(True, passages[order][1:] != passages[order][:-1])
    smallest = np.minimum.reduceat(owner[order], np.flatnonzero(heads))[np.cumsum(heads) - 1]
    again[places[order]] = owner[order] > smallest
    return again[valid]


def remove_repeated_passages(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut from every document the words of each passage that starts in an earlier one too.

    A word goes when some ``window`` consecutive words around it also start in a
    document with a smaller id. Words are compared as they are, whatever
    white space divides them; passages are judged on the texts as given.

    Returns the id, n_units (words of the text), spans (removed runs as first
    word and end) and kept (the words left, joined by one space, as UTF-8).
    Null texts count as empty; a null id counts as the smallest. Ids should
    be unique: rows that repeat an id are one document for the search, and equal
    ones get equal results. Other columns are not read.
    """
    phrase = min(PHRASE_WORDS, window)

    def find(data, offsets, ids):
        return repeated_passages(data, offsets, ids, window, phrase)

    return remove_repeats(docs, Units(words=True, window=window, gram=phrase), find, doc_id, text)
