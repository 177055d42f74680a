"""Judge documents by how far their character and word histograms lie from their language.

Prose of one language uses letters, spaces and marks, and its commonest words, in steady shares.
Tables, code, symbol noise and word lists don't. Each document has two histograms, of
character classes and of common words; the references are those of all documents of its language
together. The distance is that of Jensen and Shannon, from 0 (alike) to 1.

A short text has unsteady shares. Texts below a minimum length are dropped unjudged, and the limit
for common words is wider the shorter a text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.textarrays import (
    BYTE_CODES,
    LOWER_CODES,
    WORD_BYTE,
    RunningCodes,
    inside_texts,
    text_slices,
    word_bounds,
)

# The commonest words of each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with be by as this are at from",
    "fr": "de la le et les des en un du une que pour est qui par dans sur au pas avec",
    "de": "der die und in den von zu das mit sich auf des für ein ist nicht dem im als eine",
    "es": "de la que el en y los se del las por un no con su una es para al lo",
}
# Bytes by class: lower case, upper case, digits, white space, closing marks, other marks, beyond ASCII.
CLASSES = 7
SYMBOLS = b"#*$%&|<>"

MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.24
# For an endless text; chance moves the shares of n words by about 1 / sqrt(n).
MAX_WORD_DISTANCE = 0.24
WORD_DISTANCE_SLACK = 0.7


def _byte_classes() -> np.ndarray:
    kind = np.full(256, 5, dtype=np.uint8)
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 6
    kind[~WORD_BYTE] = 3
    kind[list(b".,;:!?'\"()-")] = 4
    return kind


BYTE_CLASS = _byte_classes()
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})


def _word_codes() -> np.ndarray:
    raw = [w.encode() for w in WORDS]
    ends = np.cumsum([len(w) for w in raw])
    return RunningCodes(LOWER_CODES[np.frombuffer(b"".join(raw), np.uint8)]).between(ends - [len(w) for w in raw], ends)


def repeated(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of codes in order of their texts: which occur twice or more in their text, and which did so before."""
    order = np.lexsort((np.arange(len(codes)), codes, owner))
    same = np.zeros(len(codes) + 1, dtype=bool)
    same[1:-1] = (codes[order][1:] == codes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice, later = np.empty(len(codes), dtype=bool), np.empty(len(codes), dtype=bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The features of every text; classes and common have one row for each text."""
    texts = len(offsets) - 1
    starts, ends, at = word_bounds(data, offsets)
    counts = np.diff(at)
    total = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
    of_word = np.repeat(np.arange(texts), counts)

    # A line goes on to the next line feed or the end of its text.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], offsets[np.searchsorted(offsets, line_starts, "right")])
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    text_of = np.searchsorted(offsets, line_starts, "right") - 1
    exact = RunningCodes(BYTE_CODES[data])
    again = repeated(exact.between(line_starts, line_ends), text_of)[1]

    # Words inside three-word windows that their text has twice or more.
    words = exact.between(starts, ends)
    triples = np.flatnonzero(inside_texts(at, 3)) if len(words) else np.zeros(0, np.int64)
    found = triples[repeated(RunningCodes(words).between(triples, triples + 3), of_word[triples])[0]]
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[found + i] = True

    common, known = np.zeros((texts, len(WORDS) + 1), np.int64), _word_codes()
    order = np.argsort(known)
    lower = RunningCodes(LOWER_CODES[data]).between(starts, ends)
    place = order[np.minimum(np.searchsorted(known[order], lower), len(known) - 1)]
    place[known[place] != lower] = len(WORDS)
    np.add.at(common, (of_word, place), 1)
    kind = BYTE_CLASS[data]
    return {
        "n_words": counts,
        "word_chars": total(WORD_BYTE[data] & ((data < 128) | (data >= 192))),
        "n_symbols": total(np.isin(data, list(SYMBOLS))),
        "n_dup_lines": np.bincount(text_of[again], minlength=texts),
        "n_repeat_words": np.bincount(of_word[covered], minlength=texts),
        "classes": np.stack([total(kind == c) for c in range(CLASSES)], axis=1),
        "common": common,
    }


def distances(histograms: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row from the reference; 0 where either is empty."""
    totals = histograms.sum(axis=1, keepdims=True)
    if not reference.sum():
        return np.zeros(len(histograms))
    p, q = histograms / np.maximum(totals, 1), reference / reference.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0.0).sum(axis=1) for x in (p, np.broadcast_to(q, p.shape))]
    return np.where(totals[:, 0] > 0, np.sqrt(np.maximum(sum(parts) / 2, 0)), 0.0)


def arrow_struct(columns: dict[str, np.ndarray]) -> pa.StructArray:
    arrays = []
    for values in columns.values():
        flat = pa.array(values.ravel())
        if values.ndim == 2:
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)
        arrays.append(flat)
    return pa.StructArray.from_arrays(arrays, list(columns))


def measured(column: pa.Array) -> dict[str, np.ndarray]:
    """The features of a column of texts."""
    if not len(column):
        return measure(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    batch = pa.RecordBatch.from_arrays([column], ["text"])
    parts = [measure(data, offsets) for _, data, offsets in text_slices([batch], 0)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The summed class and word histograms of all documents of each language.

    Only one small row for each language reaches the driver.
    """

    @F.arrow_udf("classes array<long>, common array<long>")
    def histograms(column: pa.Array) -> pa.Array:
        found = measured(column)
        return arrow_struct({name: found[name] for name in ("classes", "common")})

    bins = (("classes", CLASSES), ("common", len(WORDS) + 1))
    sums = [F.array(*[F.sum(F.col(f"h.{name}")[i]) for i in range(size)]).alias(name) for name, size in bins]
    rows = docs.where(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), histograms(text).alias("h")).groupBy("lang").agg(*sums)
    return {r["lang"]: (np.array(r["classes"]), np.array(r["common"])) for r in rows.collect()}


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add ``quality``: what was measured of each whole text, and whether to keep it.

    Fields: n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with a word
    that equal an earlier line); n_repeat_words (words in three-word windows that the text has
    twice or more); class_distance and word_distance from the language's reference; and kept.

    A text is dropped when it has fewer than MIN_WORDS words, when more than half of its words lie in
    repeated windows, or when a distance is above its limit. A document without a language is held
    against the language nearest to it, and against none in a table that names no language. Null texts
    count as empty. Repeated rows are judged alike. An existing column ``quality`` is replaced.
    """
    references = language_references(docs, text, lang)

    @F.arrow_udf(
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "class_distance double, word_distance double, base_failed boolean, kept boolean"
    )
    def judge(column: pa.Array, langs: pa.Array) -> pa.Array:
        found = measured(column)
        classes, common = found.pop("classes"), found.pop("common")
        names = np.array(langs.to_pylist(), dtype=object)
        apart = np.full((2, len(names)), np.inf)
        for name, reference in references.items():
            rows = np.array([n is None or n == name for n in names], dtype=bool)
            for i, (histogram, expected) in enumerate(zip((classes, common), reference, strict=True)):
                apart[i, rows] = np.minimum(apart[i, rows], distances(histogram[rows], expected))
        apart[np.isinf(apart)] = 0.0
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
        limit = MAX_WORD_DISTANCE + WORD_DISTANCE_SLACK / np.sqrt(np.maximum(found["n_words"], 1))
        kept = ~failed & (apart[0] <= MAX_CLASS_DISTANCE) & (apart[1] <= limit)
        return arrow_struct(found | {"class_distance": apart[0], "word_distance": apart[1], "base_failed": failed, "kept": kept})

    return docs.withColumn("quality", judge(text, lang))
