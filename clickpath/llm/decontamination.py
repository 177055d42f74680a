"""Find benchmark items inside documents: MinHash containment search by item size.

An item is short and a document long, so their similarity is tiny even when the document holds the
whole item. What counts is containment: the share of the item's word shingles that the document has.

Each item is known by its MinHash sketch, the shingles with the least fingerprints. Items are
partitioned by size, and the sketch of a partition is just long enough for the smallest containment:
an item of n shingles that may lack m of them needs m + 1 in its sketch, and then one of these is in every
document that contains it. So a document is looked at again only if it has a sketched shingle, no item is
missed, and the exact containment of the candidates decides.

Case and punctuation don't count: words are runs of letters and digits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.textarrays import (
    LOWER_CODES,
    RunningCodes,
    inside_texts,
    sequence_codes,
    shingle_codes,
    text_bytes,
    text_slices,
    word_bounds,
)

SHINGLE_WORDS = 5
# Items whose sketches and shingles are sent to the workers at once, about 5 KB each.
BLOCK_ITEMS = 20_000

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[48:58] = _LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the words of each text, and the n + 1 word offsets."""
    starts, ends, at = word_bounds(data, offsets, _LETTERS)
    return RunningCodes(LOWER_CODES[data]).between(starts, ends), at


class Sketches:
    """The items of one block: their shingles, and the sketched ones among them."""

    def __init__(self, items: pa.Table, width: int, containment: float):
        data, offsets = text_bytes(items.column("text").combine_chunks())
        words, at = text_words(data, offsets)
        # Items with fewer words than a shingle are one sequence, looked for at every word of a document.
        self.width, self.short = width, [k for k in range(1, width) if (np.diff(at) == k).any()]
        codes, owner = shingle_codes(words, at, width)
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1]))[: len(codes)]
        codes, owner = codes[new], owner[new]
        self.sizes = np.bincount(owner, minlength=items.num_rows)
        # Partition k holds the items of up to 2 ** k shingles.
        upper = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(np.int64)
        length = np.floor(upper * (1 - containment) + 1e-9).astype(np.int64) + 1
        rank = np.arange(len(codes)) - np.concatenate(([0], np.cumsum(self.sizes)))[owner]
        self.sketched = np.unique(codes[rank < length[owner]])
        order = np.argsort(codes, kind="stable")
        self.codes, self.items = codes[order], owner[order]
        self.all = np.unique(codes)

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All fingerprints of the documents that an item may have, and the index of each one's text."""
        words, at = text_words(data, offsets)
        found = [shingle_codes(words, at, self.width)]
        for size in self.short if len(words) else []:
            starts = np.flatnonzero(inside_texts(at, size))
            found.append((sequence_codes(words, starts, size), np.searchsorted(at, starts, "right") - 1))
        codes, owner = (np.concatenate(x) for x in zip(*found, strict=True))
        return codes, owner

    def find(self, codes: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, item, shared shingles) for every pair that shares any, of texts with a sketched shingle."""
        near = np.zeros(texts, dtype=bool)
        near[owner[_is_in(codes, self.sketched)]] = True
        keep = near[owner]
        codes, owner = codes[keep], owner[keep]
        keep = _is_in(codes, self.all)
        codes, owner = codes[keep], owner[keep]
        low, high = np.searchsorted(self.codes, codes), np.searchsorted(self.codes, codes, "right")
        count = high - low
        at = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum()) if len(count) else low
        triples = np.unique(np.stack((np.repeat(owner, count), self.items[at], np.repeat(codes, count).astype(np.int64))), axis=1)
        pair, shared = np.unique(triples[0] * len(self.sizes) + triples[1], return_counts=True)
        return pair // len(self.sizes), pair % len(self.sizes), shared


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in an ordered array; a table of their last 20 bits settles most of them."""
    if not len(ordered):
        return np.zeros(len(values), dtype=bool)
    low = np.uint64((1 << 20) - 1)
    table = np.zeros(1 << 20, dtype=bool)
    table[ordered & low] = True
    found = table[values & low]
    maybe = np.flatnonzero(found)
    place = np.minimum(np.searchsorted(ordered, values[maybe]), len(ordered) - 1)
    found[maybe] = ordered[place] == values[maybe]
    return found


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, containment: float = 0.8, width: int = SHINGLE_WORDS, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Every (document, item) where the document has at least ``containment`` of the item's shingles.

    Returns the two ids, n_shingles (of the item), n_shared and containment. Both tables have their text in
    the column ``text``. An item with fewer words than a shingle is found wherever
    a document has its words in a row. Null and empty texts match nothing. Rows that repeat an id give repeated
    results. Items are taken in blocks of BLOCK_ITEMS, each held against all documents, so no block outgrows a worker.
    """
    spark = docs.sparkSession
    id_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, doc_id), (items, item_id)))
    schema = f"`{doc_id}` {id_type}, `{item_id}` {item_type}, n_shingles long, n_shared long, containment double"

    def search(block: pa.Table) -> DataFrame:
        sent = spark.sparkContext.broadcast(block)

        def run(batches):
            sketches = Sketches(sent.value, width, containment)
            for rows, data, offsets in text_slices(batches):
                codes, owner = sketches.shingles(data, offsets)
                texts, found, shared = sketches.find(codes, owner, rows.num_rows)
                size = sketches.sizes[found]
                keep = shared >= containment * size - 1e-9
                texts, found, shared, size = texts[keep], found[keep], shared[keep], size[keep]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(texts)), sent.value.column("id").combine_chunks().take(pa.array(found)), pa.array(size), pa.array(shared), pa.array(shared / size)],
                    [doc_id, item_id, "n_shingles", "n_shared", "containment"],
                )

        return docs.select(doc_id, text).mapInArrow(run, schema)

    found = spark.createDataFrame([], schema)
    for block in _blocks(items.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")):
        found = found.unionByName(search(block))
    return found


def _blocks(items: DataFrame):
    """The items in tables of BLOCK_ITEMS rows, one at a time on the driver."""
    schema = pa.schema([("id", items.limit(0).toArrow().schema.field("id").type), ("text", pa.string())])
    held: list[dict] = []
    for row in items.toLocalIterator():
        held.append(row.asDict())
        if len(held) == BLOCK_ITEMS:
            yield pa.Table.from_pylist(held, schema)
            held = []
    if held:
        yield pa.Table.from_pylist(held, schema)
