"""Find the rows with the highest inner products for many queries, exactly: a nearest-neighbour join over Voronoi cells.

1. Queries and data are grouped by the nearest of a few pivots, rows drawn from the data.
2. Each group is summed up: how far its rows lie from the pivot, and how long its queries are. For a query q near pivot p and a
   row s near pivot r, the product q s differs from p r by no more than |q - p| |r| + |q| |s - r|. So the summaries give, for each
   group of queries, a score that its queries' results reach at least, and the cells and rows that can reach it.
3. Only those are brought together. Cells are cut into blocks and the queries into parts, so that a task has a bounded number of both
   even if most rows lie in one cell. Each task finds the best rows of its block, and the best of these are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpath.session import shared_dir

# Rows of a cell, and queries, that meet in one task.
BLOCK_ROWS = 20_000
PART_QUERIES = 20_000
# Scores computed at once in a task.
SCORES = 4_000_000
_USABLE = "id IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def group_by_pivot(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's nearest pivot, the distance to it, and the vector's length."""

    def run(batches):
        for batch in batches:
            v = as_matrix(batch.column("v"), pivots.shape[1])
            square = (v * v).sum(axis=1)
            apart = square[:, None] - 2 * v @ pivots.T + (pivots * pivots).sum(axis=1)
            cell = apart.argmin(axis=1) if len(v) else np.zeros(0, np.int64)
            far = np.sqrt(((v - pivots[cell]) ** 2).sum(axis=1))
            columns = [pa.array(cell, pa.int32()), pa.array(far), pa.array(np.sqrt(square))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "cell", "far", "length"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{fields}, cell int, far double, length double")


def needed_cells(pivots: np.ndarray, queries: list, cells: list, nearest: list, k: int) -> list[tuple[int, int, float]]:
    """(group of queries, cell, least distance from the cell's pivot) of the rows that may be among the k best.

    ``queries`` has cell, far and length of the groups (the greatest), ``cells`` has cell and far, and
    ``nearest`` has cell and far of some rows in each cell.
    """
    product, length = pivots @ pivots.T, np.sqrt((pivots * pivots).sum(axis=1))
    near, distance = np.array([r.cell for r in nearest]), np.array([r.far for r in nearest])
    out = []
    for group in queries:
        middle, spread = product[group.cell], group.far * length
        slack = 1e-9 * (np.abs(middle).max() + spread.max() + group.length * max(c.far for c in cells) + 1)
        lowest = np.sort(middle[near] - spread[near] - group.length * distance)[::-1]
        # One of these rows may be the query itself.
        reached = lowest[k] - slack if len(lowest) > k else -math.inf
        for cell in cells:
            best = middle[cell.cell] + spread[cell.cell]
            if best + group.length * cell.far >= reached:
                out.append((group.cell, cell.cell, max(0.0, (reached - best) / group.length) if group.length else 0.0))
    return out


def best_in_block(queries: pa.Table, rows: pa.Table, k: int, width: int) -> pa.Table:
    """The k best rows of a block for each query; of equal scores, those with the smallest ids."""
    ids = rows.column("id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, v = ids[order], as_matrix(rows.column("v"), width)[order]
    q, own = as_matrix(queries.column("v"), width), queries.column("id").to_numpy()
    found = []
    step = max(1, SCORES // max(1, len(ids)))
    for start in range(0, len(q) if len(ids) else 0, step):
        scores = q[start : start + step] @ v.T
        low, high = (np.searchsorted(ids, own[start : start + step], side) for side in ("left", "right"))
        for i in np.flatnonzero(low < high):
            scores[i, low[i] : high[i]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        query, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        score = scores[query, row]
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < k
        found.append((query[keep] + start, ids[row[keep]], score[keep]))
    query, row, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    names = ["query", "query_id", "id", "score"]
    return pa.table([queries.column("query").to_numpy()[query], own[query], row, score.astype(np.float64)], names)


def best_matches(data: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", pivots: int = 32) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner products for each row of ``queries``; all, if there are fewer.

    Both tables have ``vec_id`` (an integer) and ``vector`` (numbers; shorter vectors end in zeros). Rows with the query's own
    id are left out. Returns query_id, rank (from 1), the id and score; of equal scores, smaller ids come first.
    Rows take no part if their id or vector is null, or if the vector is empty or holds a null or a number that is not finite. Rows that
    repeat an id count one by one, as queries too. Scores are exact as long as they are whole numbers below 2 ** 53.
    """
    spark = data.sparkSession
    shared_dir(spark)
    usable = lambda rows: rows.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(_USABLE)
    rows, asked = usable(data), usable(queries).withColumn("query", F.monotonically_increasing_id())
    schema = f"query_id long, rank int, `{vec_id}` long, score double"
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(pivots).toArrow().column("v")
    width = max(x.agg(F.max(F.size("v"))).first()[0] or 0 for x in (rows, asked))
    if not len(drawn):
        return spark.createDataFrame([], schema)
    centres = np.unique(as_matrix(drawn, width), axis=0)

    rows, asked = group_by_pivot(rows, centres).checkpoint(), group_by_pivot(asked, centres).checkpoint()
    groups = asked.groupBy("cell").agg(F.max("far").alias("far"), F.max("length").alias("length"), F.count("*").alias("n")).collect()
    cells = rows.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect()
    by_distance = F.row_number().over(Window.partitionBy("cell").orderBy("far"))
    nearest = rows.select("cell", "far", by_distance.alias("place")).where(F.col("place") <= k + 1).collect()
    pairs = needed_cells(centres, groups, cells, nearest, k)
    if not pairs:
        return spark.createDataFrame([], schema)

    blocks = {c.cell: math.ceil(c.n / BLOCK_ROWS) for c in cells}
    parts = math.ceil(sum(g.n for g in groups) / PART_QUERIES)
    least = {cell: min(d for _, c, d in pairs if c == cell) for cell in {c for _, c, _ in pairs}}
    to_cells = spark.createDataFrame([(g, c, blocks[c]) for g, c, _ in pairs], "cell int, other int, blocks int")
    wanted = spark.createDataFrame([(c, blocks[c], d) for c, d in least.items()], "cell int, blocks int, least double")
    sent = asked.join(F.broadcast(to_cells), "cell").select(
        "query", "id", "v", F.col("other").alias("cell"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.pmod(F.xxhash64("query"), F.lit(parts)).cast("int").alias("part")
    )
    kept = rows.join(F.broadcast(wanted), "cell").where("far >= least").select(
        "id", "v", "cell", F.expr("int(pmod(xxhash64(id), blocks))").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    )
    keys = ("cell", "block", "part")
    found = sent.groupBy(*keys).cogroup(kept.groupBy(*keys)).applyInArrow(lambda q, r: best_in_block(q, r, k, width), "query long, query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(vec_id), "score")
