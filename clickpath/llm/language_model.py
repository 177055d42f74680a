"""Score texts with a bigram model learned from part of them, with exact counts of every word and bigram.

A word w after v has the probability (c(v w) + m p(w)) / (c(v) + m), where p(w) is the add-one estimate from the word's own
count, and m grows with the square root of c(v): the rarer v is, the more its few bigrams are trusted.

The counts grow with the corpus, so no worker holds them all. Instead, slices of texts ask for what they need:

1. Texts are stored in slices. Each slice sends every distinct word and bigram once, with its own count, to the shard of
   that n-gram. A word that fills the corpus therefore costs each slice one entry.
2. A shard adds up the counts of all slices and answers each with the totals, in the order asked. The answers need no keys.
3. Each slice scores its texts with the answers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.pieces import NO_ID, ids_of, pack, shard_count, unpack
from clickpath.llm.textarrays import LOWER_CODES, RunningCodes, mix, text_slices, word_bounds
from clickpath.session import shared_dir

# How much weight the words' own counts get after a word, in roots of that word's count.
MASS = 10.0
# Bytes of text in a slice, and the share of a shard of texts whose n-grams make up a shard of counts.
SLICE_TEXT = 16_000_000
SPREAD = 0.4
END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
# N-grams are told apart by this many bits of their codes.
KEY_BITS = 48


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of each text and its end, and the n + 1 token offsets."""
    starts, ends, at = word_bounds(data, offsets)
    out = np.full(len(starts) + len(offsets) - 1, END, dtype=np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    out[np.arange(len(starts)) + text] = RunningCodes(LOWER_CODES[data]).between(starts, ends)
    return out, at + np.arange(len(offsets))


def ngrams_of(texts: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the tokens of a slice and of their bigrams, and the token offsets of the texts; the first token follows an end."""
    offsets = np.concatenate(([0], np.cumsum(texts["size"])))
    parts, at, low = [], [np.zeros(1, np.int64)], 0
    while low < len(texts["size"]):  # some texts at a time: the arrays per byte are large
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + 2_000_000, "right")) - 1)
        tokens, cuts = tokens_of(texts["text"][offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        parts.append(tokens)
        at.append(cuts[1:] + at[-1][-1])
        low = high
    tokens = np.concatenate(parts)
    before = np.concatenate(([END], tokens[:-1]))
    keep = np.uint64(64 - KEY_BITS)
    return tokens >> keep, mix(before * _STEP + tokens) >> keep, np.concatenate(at)


def to_planes(values: np.ndarray) -> np.ndarray:
    """Whole numbers as their first bytes, then their second ones and so on, which packs well if most are small."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).ravel()


def from_planes(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def stored_slices(docs: DataFrame) -> DataFrame:
    """Texts of (id, text, held_out) packed into numbered slices."""

    def run(batches):
        gathered, size = [], 0
        for rows, data, offsets in text_slices(batches):
            held = rows.column(2).to_numpy(zero_copy_only=False)
            gathered.append({"id": ids_of(rows), "held_out": held, "size": np.diff(offsets), "text": data})
            size += len(data)
            if size >= SLICE_TEXT:
                yield row(gathered)
                gathered, size = [], 0
        if gathered:
            yield row(gathered)

    def row(parts):
        whole = pack(**{k: np.concatenate([p[k] for p in parts]) for k in parts[0]})
        return pa.RecordBatch.from_arrays([pa.array([whole], pa.binary())], ["texts"])

    return docs.mapInArrow(run, "texts binary").checkpoint().withColumn("slice", F.monotonically_increasing_id())


def ask_for_counts(slices: DataFrame, shards: int) -> DataFrame:
    """The distinct n-grams of each slice with their counts in its training texts, by shard."""
    width = (1 << KEY_BITS) // shards + 1

    def run(batches):
        for batch in batches:
            for number, payload in zip(batch.column("slice").to_pylist(), batch.column("texts").to_pylist(), strict=True):
                texts = unpack(payload)
                words, pairs, at = ngrams_of(texts)
                learn = np.repeat(~texts["held_out"], np.diff(at))
                sent: list[dict] = [{} for _ in range(shards)]
                for kind, codes in (("words", words), ("pairs", pairs)):
                    keys, place = np.unique(codes, return_inverse=True)
                    counts = np.bincount(place, learn).astype(np.int64)
                    cuts = np.searchsorted(keys, np.arange(1, shards).astype(np.uint64) * np.uint64(width))
                    for part, own, n in zip(sent, np.split(keys, cuts), np.split(counts, cuts), strict=True):
                        if len(own):
                            part[kind], part[f"{kind}_n"] = to_planes(np.diff(own, prepend=np.uint64(0))), to_planes(n)
                to = [i for i, part in enumerate(sent) if part]
                columns = [pa.array(to, pa.int32()), pa.array([number] * len(to), pa.int64()), pa.array([pack(**sent[i]) for i in to], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "slice", "payload"])

    return slices.select("slice", "texts").mapInArrow(run, "shard int, slice long, payload binary")


def answer(table: pa.Table) -> pa.Table:
    """One shard's total counts for each slice that asked, and, in the first row, its tokens and distinct words in training."""
    asked = [unpack(p) for p in table.column("payload").to_pylist()]
    replies: list[dict] = [{} for _ in asked]
    n_tokens = n_words = 0
    for kind in ("words", "pairs"):
        own = [i for i, part in enumerate(asked) if kind in part]
        if not own:
            continue
        keys = [np.cumsum(from_planes(asked[i][kind]), dtype=np.uint64) for i in own]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, np.concatenate([from_planes(asked[i][f"{kind}_n"]) for i in own])).astype(np.int64)
        for i, part in zip(own, np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1]), strict=True):
            replies[i][kind] = to_planes(part)
        if kind == "words":
            n_tokens, n_words = int(totals.sum()), int((totals > 0).sum())
    once = lambda value: pa.array([value] + [0] * (len(asked) - 1), pa.int64())
    columns = [table.column("slice"), table.column("shard"), pa.array([pack(**r) for r in replies], pa.binary()), once(n_tokens), once(n_words)]
    return pa.table(columns, ["slice", "shard", "totals", "n_tokens", "n_words"])


def score_texts(docs: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model learned from the rows where the SQL condition ``training`` holds.

    Words are compared without regard to ASCII case, and each text has one end, which counts as a token.
    Returns the id, held_out, n_tokens, n_known (tokens met in training), train_tokens, base_score (log10
    probability with exact add-one word counts) and score (the bigram model's). A null text is empty: it is its end
    alone. A null condition means held out. Without training rows, every token has the same base score. Each row is scored
    by itself, so ids may repeat or be null. Texts are never cut; a slice holds one long text or many short ones.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.expr(f"coalesce(NOT ({training}), true)").alias("held_out"))
    slices = stored_slices(rows)
    schema = "slice long, shard int, totals binary, n_tokens long, n_words long"
    counts = ask_for_counts(slices, shard_count(rows, "text", SPREAD)).groupBy("shard").applyInArrow(answer, schema).checkpoint()
    total = counts.agg(F.sum("n_tokens").alias("n"), F.sum("n_words").alias("v")).first()
    n, v = total["n"] or 0, total["v"] or 0

    def score(stored: pa.Table, replies: pa.Table) -> pa.Table:
        texts = unpack(stored.column("texts")[0].as_py())
        words, pairs, at = ngrams_of(texts)
        found = [unpack(p) for p in replies.sort_by("shard").column("totals").to_pylist()]
        # Shards are ranges of keys, so their answers in turn follow the order of all keys.
        count, joint = (
            np.concatenate([from_planes(f[kind]) for f in found if kind in f])[np.unique(codes, return_inverse=True)[1]].astype(np.float64)
            for kind, codes in (("words", words), ("pairs", pairs))
        )
        # The first token of a text follows an end, which is also the last token of the text before.
        end = count[-1]
        before = np.concatenate(([end], count[:-1]))
        mass = MASS * np.sqrt(before + 1)
        scores = np.log10((joint + mass * (count + 1) / (n + v + 1)) / (before + mass))
        total_of = lambda values: np.add.reduceat(values, at[:-1])
        tokens = np.diff(at)
        columns = [
            pa.array(texts["id"], mask=texts["id"] == NO_ID),
            pa.array(texts["held_out"]),
            pa.array(tokens),
            pa.array(total_of((count > 0).astype(np.int64))),
            pa.array(np.full(len(tokens), n)),
            pa.array(total_of(np.log10(count + 1)) - tokens * math.log10(n + v + 1)),
            pa.array(total_of(scores)),
        ]
        return pa.table(columns, ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = slices.groupBy("slice").cogroup(counts.select("slice", "shard", "totals").groupBy("slice")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", doc_id)
