"""Link documents whose sets of word shingles are alike: an exact Jaccard join.

The overlaps of all documents are the product of the sparse document-by-shingle matrix with its
transpose. Almost all of it is nothing, so it is computed in blocks that may hold a link:

1. Candidates. Order a document's shingles by fingerprint and take every run of four neighbours as a
   key. With a similarity of 0.8, at most a fifth of the joint shingles is in one document only. These can
   break up no more than a part of the runs, so two similar documents of 20 or more shingles always share
   one. Documents that merely quote the same passage rarely do, since a run draws on the whole text. Smaller
   documents use single shingles as keys. Documents connected by shared keys form a cluster.
2. Product. Equal sets count once. A cluster's sets are ordered by size and cut into blocks; for each pair of
   blocks whose sizes allow a link, the overlaps add up over slices of shingles.
3. Links join clusters' members into components; each block only reports how its sets hang together.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.components import connected_components, star_links
from clickpath.llm.pieces import FLUSH_BYTES, PAYLOAD, Outbox, ids_of, shard_count, unpack
from clickpath.llm.running import running_total
from clickpath.llm.textarrays import (
    LOWER_CODES,
    RunningCodes,
    distinct_by_text,
    mix,
    shingle_codes,
    text_slices,
    word_bounds,
)

RUN = 4
# From this size on similar sets share a run; sets up to SINGLES use single shingles too.
SMALLEST, SINGLES = 20, 25
BLOCK_SETS = 1000
SLICE_COLUMNS = 4096
MIN_PERCENT = 80


def text_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, by text and fingerprint, and the offsets between texts."""
    starts, ends, at = word_bounds(data, offsets)
    words = RunningCodes(LOWER_CODES[data]).between(starts, ends)
    codes, owner = distinct_by_text(*shingle_codes(words, at, width))
    return codes, np.searchsorted(owner, np.arange(len(offsets)))


def shared_key_links(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of each key's smallest id, and links that connect the others with it."""
    order = np.lexsort((ids, keys))
    head = np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)]
    first = ids[order[head]][np.cumsum(head) - 1]
    other = ids[order] != first
    return order[head], star_links(np.stack((ids[order][other], first[other])))


def candidate_links(docs: DataFrame, doc_id: str, text: str, width: int, shards: int) -> DataFrame:
    """Links (a, b) that connect all documents sharing a key.

    Similar documents share most keys, and would be linked again in every shard. So each key tells which key comes before it in
    its document: documents that share both are connected where that one is, and only one of them is linked for this key.
    """

    def keys_of(codes: np.ndarray, size: np.ndarray):
        """Keys, the document of each, and a mark of the key before it (0 for a document's first)."""
        of = np.repeat(np.arange(len(size)), size)
        runs, single = RunningCodes(mix(codes)).every(RUN), mix(codes)
        whole = (of[: len(runs)] == of[RUN - 1 :]) & (size[of[: len(runs)]] >= SMALLEST) if len(runs) else np.zeros(0, bool)
        found = []
        for values, places in ((runs, np.flatnonzero(whole)), (single, np.flatnonzero(size[of] <= SINGLES))):
            before = (values[places - 1] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
            before[(places == 0) | (of[places - 1] != of[places])] = 0
            found.append((values[places], of[places], before))
        return (np.concatenate(x) for x in zip(*found, strict=True))

    def send(batches):
        out, local = Outbox(shards), Outbox(shards)
        for rows, data, offsets in text_slices(batches):
            codes, at = text_sets(data, offsets, width)
            if not len(codes):
                continue
            keys, of, before = keys_of(codes, np.diff(at))
            ids = ids_of(rows)[of]
            kept, links = shared_key_links(keys, ids)
            kept.sort()
            shard = (keys[kept] % np.uint64(shards)).astype(np.int64)
            out.add(shard, {}, key=keys[kept] >> np.uint64(24), id=ids[kept], before=before[kept])
            yield from out.flush() if out.bytes > FLUSH_BYTES else ()
            if links.size:
                local.add(np.zeros(links.shape[1], np.int64) + int(links[0, 0]) % shards, {}, a=links[0], b=links[1])
                yield from local.flush()
        yield from out.flush()

    def meet(table: pa.Table) -> pa.Table:
        parts = [unpack(p) for p in table.column("payload").to_pylist()]
        sent, links = [p for p in parts if "key" in p], [np.stack((p["a"], p["b"])) for p in parts if "a" in p]
        if sent:
            keys, ids, before = (np.concatenate([p[k] for p in sent]) for k in ("key", "id", "before"))
            order = np.lexsort((ids, before, keys))
            keys, ids, before = keys[order], ids[order], before[order]
            apart = before == 0
            apart[:1] = True
            apart[1:] |= (keys[1:] != keys[:-1]) | (before[1:] != before[:-1])
            links.append(shared_key_links(keys[apart], ids[apart])[1])
        links = star_links(np.concatenate(links, axis=1))
        return pa.table([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(send, PAYLOAD).groupBy("shard").applyInArrow(meet, "a long, b long").distinct()


def sized_sets(docs: DataFrame, doc_id: str, text: str, width: int, sets: bool) -> DataFrame:
    """The number of shingles of every document; with ``sets`` also a key of the set and its shingles."""

    def run(batches):
        for rows, data, offsets in text_slices(batches):
            codes, at = text_sets(data, offsets, width)
            columns = [rows.column(i) for i in range(rows.num_columns) if i != 1] + [pa.array(np.diff(at))]
            names = [n for n in rows.schema.names if n != text] + ["n_shingles"]
            if sets:
                columns.append(pa.array(RunningCodes(mix(codes)).between(at[:-1], at[1:]).view(np.int64)))
                columns.append(pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer((at * 8).astype(np.int32)), pa.py_buffer(codes)]))
                names += ["set_key", "codes"]
            yield pa.RecordBatch.from_arrays(columns, names)

    others = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    schema = f"{others}, n_shingles long" + ", set_key long, codes binary" * sets
    return docs.select(doc_id, text, *[c for c in docs.columns if c not in (doc_id, text)]).mapInArrow(run, schema)


def linked(first: list[np.ndarray], second: list[np.ndarray], percent: int) -> np.ndarray:
    """For every pair of sets, whether they share ``percent`` of their union."""
    sizes = [np.array([len(s) for s in side]) for side in (first, second)]
    codes, column = np.unique(np.concatenate(first + second), return_inverse=True)
    row = np.repeat(np.arange(len(first) + len(second)), np.concatenate(sizes))
    shared = np.bincount(column, minlength=len(codes)) > 1
    place = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(first), len(second)), dtype=np.int64)
    for start in range(0, int(shared.sum()), SLICE_COLUMNS):
        low, high = np.searchsorted(column, (start, start + SLICE_COLUMNS))
        part = np.zeros((len(first) + len(second), min(SLICE_COLUMNS, int(shared.sum()) - start)), dtype=np.float32)
        part[row[low:high], column[low:high] - start] = 1
        overlap += (part[: len(first)] @ part[len(first) :].T).astype(np.int64)
    return overlap * (100 + percent) >= percent * (sizes[0][:, None] + sizes[1][None, :])


def spanning(links: np.ndarray) -> np.ndarray:
    """The smallest place each place is connected with, from a symmetric table of links."""
    label = np.arange(len(links))
    while True:
        new = np.minimum(label, np.where(links, label[None, :], len(label)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that connect the similar sets of each pair of blocks in the table."""
    rows = table.sort_by([("job", "ascending"), ("low", "ascending")])
    job, side, ids = (rows.column(c).to_numpy() for c in ("job", "low", "id"))
    codes = rows.column("codes").to_pylist()
    a, b = [], []
    bounds = np.flatnonzero(np.concatenate(([True], job[1:] != job[:-1], [True])))
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        sets = [np.frombuffer(c, np.uint64) for c in codes[start:end]]
        cut = int(side[start:end].argmax()) if side[start:end].any() else 0  # rows of the first block, if there are two
        if cut:
            across = linked(sets[:cut], sets[cut:], percent)
            table_of = np.zeros((len(sets), len(sets)), dtype=bool)
            table_of[:cut, cut:], table_of[cut:, :cut] = across, across.T
        else:
            table_of = linked(sets, sets, percent)
        label = spanning(table_of)
        own = ids[start:end]
        moved = label != np.arange(len(label))
        a.append(own[moved])
        b.append(own[label[moved]])
    return pa.table([pa.array(np.concatenate(a), pa.int64()), pa.array(np.concatenate(b), pa.int64())], ["a", "b"])


def jaccard_components(docs: DataFrame, percent: int = MIN_PERCENT, width: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its number of distinct word shingles and its component of linked documents.

    Two documents are linked when they share ``percent`` (80 at least) of their joint shingles. Words are compared without
    regard to ASCII case; a text with fewer words than a shingle is one shingle. Returns the id, n_shingles and
    component_id: the smallest id that links lead to, its own included. Null texts and texts without words have
    no shingles and no links. Ids should be unique and not null; rows that repeat an id are one document.
    """
    if percent < 80:
        raise ValueError("candidates are complete from 80 percent on")
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    shards = shard_count(docs, "text")
    clusters = connected_components(candidate_links(docs, "id", "text", width, shards))

    # Equal sets are one row from here on; the members only keep its key.
    found = docs.join(clusters, docs.id == clusters.node).select("id", "text", F.col("root").alias("cluster"))
    members = sized_sets(found, "id", "text", width, sets=True).checkpoint()
    heads = members.groupBy("cluster", "set_key").agg(F.min("id").alias("head"))
    copies = members.join(heads, ["cluster", "set_key"]).select(F.col("id").alias("a"), F.col("head").alias("b")).where("a <> b")
    sets = members.join(heads.select(F.col("head").alias("id")), "id", "left_semi").drop("set_key")

    # Blocks by size; a pair of blocks is a job unless all its sizes lie too far apart.
    placed = running_total(sets.select("cluster", "id", "n_shingles", F.lit(1).alias("one")), ["cluster"], ["n_shingles", "id"], "one", "rank")
    placed = placed.withColumn("block", F.floor((F.col("rank") - 1) / BLOCK_SETS).cast("int"))
    edges = placed.groupBy("cluster", "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    other = edges.select(F.col("cluster").alias("c"), F.col("block").alias("second"), F.col("least").alias("from"))
    near = (F.col("cluster") == F.col("c")) & (F.col("second") >= F.col("block")) & (F.col("from") * percent <= F.col("most") * 100)
    pairs = edges.join(other, near).select("cluster", F.col("block").alias("first"), "second")
    sides = F.array_distinct(F.array(F.struct(F.col("first").alias("block"), F.lit(0).alias("low")), F.struct(F.col("second").alias("block"), (F.col("first") != F.col("second")).cast("int").alias("low"))))
    jobs = pairs.select("cluster", F.xxhash64("cluster", "first", "second").alias("job"), F.explode(sides).alias("side")).select("cluster", "job", "side.*")
    work = sets.join(placed.select("id", "block"), "id").join(jobs, ["cluster", "block"]).select("id", "job", "low", "codes")
    work = work.withColumn("bin", F.pmod("job", F.lit(max(1, math.ceil(shards / 2)))))
    links = work.groupBy("bin").applyInArrow(lambda t: block_links(t, percent), "a long, b long")
    components = connected_components(links.unionByName(copies))
    sizes = sized_sets(docs, "id", "text", width, sets=False)
    joined = sizes.join(components, sizes.id == components.node, "left")
    return joined.select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("root", "id").alias("component_id"))
