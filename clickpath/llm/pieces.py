"""Bring equal windows of different documents together without shuffling every window.

Finding the windows (of 50 bytes, or 50 words) that also start in an earlier
document needs all equal windows in one place. Sending every window would
multiply the corpus by the window's length. Instead every window is dealt by
the least fingerprint of the short grams inside it: neighbours mostly share
that gram, so a run of windows travels as one piece of text, about three times
the corpus in all before compression. Equal windows hold equal grams, so they
always meet in one shard.

The flow has three steps, each an ordinary shuffle:

1. ``cut_pieces`` turns documents into compressed payloads by shard. Copies of
   a piece met in one slice of documents send their text once, with the smallest
   id; the others only report that they repeat it. A passage that fills
   the corpus therefore reaches its shard once for each slice, not once for
   each document.
2. A function of the caller finds, in one shard, the windows that also start in a
   document with a smaller id (``find_in_shards``).
3. ``cut_documents`` joins the found spans with the documents and removes them.

Shards hold about ``SHARD_BYTES`` of text, so their number follows the corpus
and the memory of a task does not.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.textarrays import (
    BYTE_CODES,
    WORD_BYTE,
    gather,
    inside_texts,
    mix,
    range_codes,
    sliding_min,
    text_slices,
    windows,
    word_bounds,
)

SHARD_BYTES = 3_000_000
# Compressed payloads are sent when this much text has gathered in a task.
FLUSH_BYTES = 48_000_000
# Of zstd. Pieces are most of what is shuffled; higher levels take much longer and save little more.
LEVEL = 5
# Texts travel about this many times inside pieces.
SPREAD = 3.5
NO_ID = np.iinfo(np.int64).min
PAYLOAD = "shard int, payload binary"


@dataclass(frozen=True)
class Units:
    """What windows are made of: bytes or words, and how many units a window and its grams have."""

    words: bool
    window: int
    gram: int

    def read(self, data: np.ndarray, offsets: np.ndarray):
        """Codes of the units, first and end byte of each, and the texts' unit offsets."""
        if self.words:
            starts, ends, at = word_bounds(data, offsets, WORD_BYTE)
            return range_codes(BYTE_CODES[data], starts, ends), starts, ends, at
        starts = np.arange(len(data))
        return BYTE_CODES[data], starts, starts + 1, offsets


def pack(**arrays: np.ndarray) -> bytes:
    """Arrays as compressed bytes."""
    raw = pickle.dumps(arrays, protocol=5)
    return len(raw).to_bytes(8, "little") + pa.Codec("zstd", compression_level=LEVEL).compress(raw, asbytes=True)


def unpack(payload: bytes) -> dict[str, np.ndarray]:
    size = int.from_bytes(payload[:8], "little")
    return pickle.loads(pa.Codec("zstd").decompress(payload[8:], size, asbytes=True))


def join_payloads(payloads: list[bytes]) -> dict[str, np.ndarray]:
    """Payloads of one kind as one set of arrays."""
    parts = [unpack(p) for p in payloads]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


class Outbox:
    """Rows for each shard, packed when enough has gathered."""

    def __init__(self, shards: int):
        self.shards, self.held, self.bytes = shards, defaultdict(list), 0

    def add(self, shard: np.ndarray, ragged: dict[str, tuple], **columns: np.ndarray) -> None:
        """Rows by shard; ragged columns come as (data, starts, lengths)."""
        order = np.argsort(shard, kind="stable")
        shard = shard[order]
        cuts = np.flatnonzero(np.diff(shard)) + 1
        bounds = np.concatenate(([0], cuts, [len(shard)])) if len(shard) else np.zeros(1, np.int64)
        sent = {name: values[order] for name, values in columns.items()}
        texts = {}
        for name, (data, starts, lengths) in ragged.items():
            lengths = lengths[order]
            texts[name] = gather(data, starts[order], lengths), np.concatenate(([0], np.cumsum(lengths)))
            self.bytes += len(texts[name][0])
        self.bytes += sum(v.nbytes for v in sent.values())
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            part = {name: values[a:b] for name, values in sent.items()}
            part |= {name: data[at[a] : at[b]] for name, (data, at) in texts.items()}
            self.held[int(shard[a])].append(part)

    def flush(self):
        """Record batches of (shard, payload)."""
        names, payloads = [], []
        for shard, parts in self.held.items():
            names.append(shard)
            payloads.append(pack(**{k: np.concatenate([p[k] for p in parts]) for k in parts[0]}))
        self.held, self.bytes = defaultdict(list), 0
        if names:
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(payloads, pa.binary())], ["shard", "payload"])


def shard_count(docs: DataFrame, text: str, spread: float = 1.0) -> int:
    """Shards of about SHARD_BYTES for all texts, each sent ``spread`` times."""
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    return int(total * spread / SHARD_BYTES) + 1


def ids_of(batch: pa.RecordBatch, column: int = 0) -> np.ndarray:
    """Document ids as numbers; a null id counts as the smallest."""
    return batch.column(column).fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)


def cut_pieces(docs: DataFrame, doc_id: str, text: str, units: Units, shards: int) -> DataFrame:
    """Payloads of text pieces by shard.

    Arrays of a payload: id, at (first window), count (windows), more (bytes less
    windows, which is the same for most pieces of bytes and so takes no room) and text. A piece
    known to repeat one of a smaller id has no bytes.
    """

    def run(batches):
        out = Outbox(shards)
        for rows, data, offsets in text_slices(batches):
            ids = ids_of(rows)
            codes, starts, ends, at = units.read(data, offsets)
            valid = inside_texts(at, units.window) if len(codes) else np.zeros(0, bool)
            if not valid.any():
                continue
            least = sliding_min(windows(codes, units.gram), units.window - units.gram + 1)
            valid = valid[: len(least)]
            new = valid.copy()
            new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
            stop = valid.copy()
            stop[:-1] &= new[1:] | ~valid[1:]
            first, last = np.flatnonzero(new), np.flatnonzero(stop)
            owner = np.searchsorted(at, first, "right") - 1
            until = last + units.window
            same = range_codes(codes, first, until) ^ mix((until - first).astype(np.uint64))
            order = np.lexsort((ids[owner], same))
            head = np.ones(len(order), dtype=bool)
            head[1:] = same[order][1:] != same[order][:-1]
            smallest = ids[owner[order[head]]][np.cumsum(head) - 1]
            repeats = np.empty(len(order), dtype=bool)
            repeats[order] = ids[owner[order]] > smallest
            begin = starts[first]
            size = np.where(repeats, 0, ends[until - 1] - begin)
            out.add(
                (mix(least[first]) % np.uint64(shards)).astype(np.int64),
                {"text": (data, begin, size)},
                id=ids[owner],
                at=(first - at[owner]).astype(np.int32),
                count=(last - first + 1).astype(np.int32),
                more=(size - (last - first + 1)).astype(np.int32),
            )
            if out.bytes > FLUSH_BYTES:
                yield from out.flush()
        yield from out.flush()

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PAYLOAD)


def find_in_shards(pieces: DataFrame, units: Units, find: Callable, shards: int) -> DataFrame:
    """Spans of units to remove, as payloads by document shard (arrays id, start, end).

    ``find(data, offsets, ids)`` gets the texts of the pieces of one shard and
    returns, for each window in order, whether it also starts in a document with
    a smaller id.
    """

    def run(table: pa.Table) -> pa.Table:
        all_pieces = join_payloads(table.column("payload").to_pylist())
        ids, at, count = all_pieces["id"], all_pieces["at"].astype(np.int64), all_pieces["count"].astype(np.int64)
        size = count + all_pieces["more"]
        known = size == 0
        offsets = np.concatenate(([0], np.cumsum(size[~known])))
        flags = find(all_pieces["text"], offsets, ids[~known])
        hit = np.flatnonzero(flags)
        until = np.cumsum(count[~known])
        owner = np.searchsorted(until, hit, "right")
        place = hit - (until - count[~known])[owner]
        owner = np.flatnonzero(~known)[owner]
        new = np.ones(len(hit), dtype=bool)
        new[1:] = (np.diff(hit) > 1) | (owner[1:] != owner[:-1])
        last = np.append(new[1:], True) if len(hit) else new
        piece = np.concatenate((np.flatnonzero(known), owner[new]))
        start = np.concatenate((at[known], at[owner[new]] + place[new]))
        end = np.concatenate((at[known] + count[known], at[owner[last]] + place[last] + 1)) + units.window - 1
        out = Outbox(shards)
        out.add(shard_of(ids[piece], shards), {}, id=ids[piece], start=start, end=end)
        batches = list(out.flush())
        return pa.Table.from_batches(batches, schema=pa.schema([("shard", pa.int32()), ("payload", pa.binary())]))

    return pieces.groupBy("shard").applyInArrow(run, PAYLOAD)


def shard_of(ids: np.ndarray, shards: int) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)


def cut_documents(docs: DataFrame, doc_id: str, text: str, spans: DataFrame, units: Units, shards: int) -> DataFrame:
    """Every document with its spans merged and what is left of its text.

    Columns: the id, n_units, spans (array of start and end, in units, ordered
    and apart) and kept (the remaining bytes; words are joined by one space).
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def send(batches):
        out = Outbox(shards)
        for rows, data, offsets in text_slices(batches):
            ids = ids_of(rows)
            out.add(shard_of(ids, shards), {"text": (data, offsets[:-1], np.diff(offsets))}, id=ids, size=np.diff(offsets))
            if out.bytes > FLUSH_BYTES:
                yield from out.flush()
        yield from out.flush()

    def cut(table: pa.Table) -> pa.Table:
        sent, found = [], []
        for payload in table.column("payload").to_pylist():
            arrays = unpack(payload)
            (sent if "text" in arrays else found).append(arrays)
        rows = {k: np.concatenate([p[k] for p in sent]) for k in ("id", "size", "text")}
        ids, offsets = rows["id"], np.concatenate(([0], np.cumsum(rows["size"])))
        _, starts, ends, at = units.read(rows["text"], offsets)
        span_of = {k: np.concatenate([p[k] for p in found]) if found else np.zeros(0, np.int64) for k in ("id", "start", "end")}
        order = np.lexsort((span_of["start"], span_of["id"]))
        span_of = {k: v[order] for k, v in span_of.items()}
        low, high = (np.searchsorted(span_of["id"], ids, side) for side in ("left", "right"))
        spans, kept = [], []
        for i in range(len(ids)):
            merged: list[list[int]] = []
            for a, b in zip(span_of["start"][low[i] : high[i]].tolist(), span_of["end"][low[i] : high[i]].tolist(), strict=True):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            spans.append([{"start": a, "end": b} for a, b in merged])
            whole = rows["text"][offsets[i] : offsets[i + 1]]
            if not units.words:
                edges = [0, *(x for span in merged for x in span), len(whole)]
                kept.append(b"".join(whole[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            else:
                words = whole.tobytes().split()
                for a, b in reversed(merged):
                    del words[a:b]
                kept.append(b" ".join(words))
        where = pa.array(ids, pa.int64(), mask=ids == NO_ID)
        span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table([where, pa.array(np.diff(at), pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())], [doc_id, "n_units", "spans", "kept"])

    sent = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(send, PAYLOAD)
    schema = f"`{doc_id}` long, n_units long, spans array<struct<start: long, end: long>>, kept binary"
    out = sent.unionByName(spans).groupBy("shard").applyInArrow(cut, schema)
    return out.withColumn(doc_id, F.col(doc_id).cast(id_type))


def remove_repeats(docs: DataFrame, units: Units, find: Callable, doc_id: str, text: str) -> DataFrame:
    """The three steps one after another."""
    docs = docs.select(doc_id, text)
    size = shard_count(docs, text)
    pieces = cut_pieces(docs, doc_id, text, units, int(size * SPREAD))
    spans = find_in_shards(pieces, units, find, size)
    return cut_documents(docs, doc_id, text, spans, units, size)
