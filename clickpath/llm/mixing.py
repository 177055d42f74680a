"""Mix documents of several sources to target weights, as a min-cost flow.

A document may belong to more than one source. Documents with the same set of
sources are interchangeable for the mix, so they are added up first: a
pattern (set of sources) has a capacity in words. Words then flow from patterns to the
quotas of their sources. A source that shares no document with another just gets its
quota; only patterns of several sources, and the sources in them, reach the driver. The first pass
over a pattern costs nothing and every further pass costs more than the one
before, so nothing is repeated while fresh text is left. Last, the flow
picks documents in a seeded random order.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.running import running_total
from clickpath.session import shared_dir

MAX_PASSES = 3
# Different sets of several sources that the flow is solved for on the driver.
MAX_PATTERNS = 10_000
# Patterns whose plan is sent to all workers; more are joined in a shuffle.
MAX_SENT = 10_000


def capped_targets(sizes: DataFrame, total: int, passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``: shares of ``total`` by ``weight``, none above ``passes`` times its source's ``source_size``.

    What a capped source can't take goes to the others by weight, until none is above.
    """
    cap, capped = F.col("source_size") * passes, -1
    rest, weight = total, sizes.agg(F.sum("weight")).first()[0]
    while True:
        share = F.lit(float(rest)) * F.col("weight") / F.lit(float(weight or 1))
        over = share > cap
        now = sizes.agg(F.count_if(over).alias("n"), F.sum(F.when(over, cap)).alias("taken"), F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if now["n"] <= capped or not now["weight"]:
            return sizes.withColumn("target", F.when(over, cap.cast("double")).otherwise(share))
        capped, rest, weight = now["n"], total - (now["taken"] or 0), now["weight"]


def min_cost_flow(capacity: dict[tuple, int], quotas: dict, passes: int = MAX_PASSES) -> dict[tuple, dict]:
    """Words from each pattern to each of its sources, filling quotas with the fewest repeats.

    Augments along cheapest paths. A pattern's n-th pass costs n - 1 a word.
    """
    nothing = object()  # None is a source
    left = {s: int(round(q)) for s, q in quotas.items()}
    flow = {p: dict.fromkeys(p, 0) for p in capacity}
    used = dict.fromkeys(capacity, 0)
    members: dict = {s: [p for p in capacity if s in p] for s in quotas}
    for level in range(1, passes + 1):  # all paths of one cost, then those of the next
        for start, size in capacity.items():
            while used[start] < level * size:
                # The shortest way to an open quota; words already placed may move to another source.
                came, queue, end = {start: nothing}, deque([start]), nothing
                while queue and end is nothing:
                    p = queue.popleft()
                    for s in p:
                        if ("to", s) in came:
                            continue
                        came["to", s] = p
                        if left[s] > 0:
                            end = s
                            break
                        for other in members[s]:
                            if other not in came and flow[other][s] > 0:
                                came[other] = s
                                queue.append(other)
                if end is nothing:
                    break
                steps, s = [], end
                amount = min(left[end], level * size - used[start])
                while True:
                    p = came["to", s]
                    steps.append((p, s, came[p]))
                    if came[p] is nothing:
                        break
                    amount = min(amount, flow[p][came[p]])
                    s = came[p]
                for p, s, back in steps:
                    flow[p][s] += amount
                    if back is not nothing:
                        flow[p][back] -= amount
                used[start] += amount
                left[end] -= amount
    return flow


def mix_sources(docs: DataFrame, sources: str, size: str, doc_id: str, weights: Sequence[float], seed: int = 17) -> DataFrame:
    """How often the mix takes each document, for each of its sources.

    ``sources`` is an array column (null entries are a source of their own; a
    null or empty array is one null source) and ``size`` the document's words. Sources
    ordered by code point, null last, take the ``weights`` in turn, repeating.
    Their targets share the corpus's size; see ``capped_targets``.

    Returns the given columns and ``picks``: an array of (source, target,
    source_size, copies), one for each source of the document. Documents of
    no size add nothing to a quota and may get any number of copies up to the passes.
    Rows that repeat an id count as documents of their own.
    """
    rows = docs.withColumn("_pattern", F.array_distinct(F.when(F.size(sources) > 0, F.col(sources)).otherwise(F.array(F.lit(None).cast("string")))))
    rows = rows.withColumn("_pattern", F.array_sort("_pattern")).withColumn("_order", F.xxhash64(F.lit(seed), F.col(doc_id)))
    shared_dir(docs.sparkSession)
    sums = rows.groupBy("_pattern").agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("_words")).checkpoint()
    sources = sums.select(F.explode("_pattern").alias("source"), "_words").groupBy("source").agg(F.sum("_words").alias("source_size"))
    sources = sources.select("*", F.col("source").isNull().alias("_last"), F.lit(1).alias("_one"))
    ranked = running_total(sources, [], ["_last", "source"], "_one", "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight")).checkpoint()
    whole = sums.agg(F.sum("_words").alias("words"), F.count("*").alias("n")).first()
    targets = capped_targets(ranked, whole["words"] or 0)

    # Each source gets a stretch of the pattern's documents laid end to end, pass after pass.
    stretch = "array<struct<source: string, target: double, source_size: long, low: long, high: long>>"
    alone = sums.where(F.size("_pattern") == 1).join(targets, F.col("_pattern")[0].eqNullSafe(F.col("source")))
    own = F.array(F.struct("source", "target", "source_size", F.lit(0).cast("long").alias("low"), F.bround("target").cast("long").alias("high")))
    plan = alone.select(F.col("_pattern").alias("_of"), "_words", own.cast(stretch).alias("_stretches"))
    shared = sums.where(F.size("_pattern") > 1).limit(MAX_PATTERNS + 1).collect()
    if len(shared) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} different sets of several sources")
    if shared:
        names = docs.sparkSession.createDataFrame([(s,) for s in {s for r in shared for s in r["_pattern"]}], "_name string")
        mixed = F.col("source").eqNullSafe(F.col("_name"))
        quotas = {r["source"]: r for r in targets.join(F.broadcast(names), mixed).collect()}
        fixed = alone.join(F.broadcast(names), mixed).select("_pattern", "_words").collect()
        capacity = {tuple(r["_pattern"]): r["_words"] for r in [*shared, *fixed]}
        flow = min_cost_flow(capacity, {s: r["target"] for s, r in quotas.items()})
        solved = []
        for pattern, words in capacity.items():
            at, stretches = 0, []
            for s in pattern:
                stretches.append((s, quotas[s]["target"], quotas[s]["source_size"], at, at + flow[pattern][s]))
                at += flow[pattern][s]
            solved.append((list(pattern), words, stretches))
        plan = plan.join(F.broadcast(names), F.col("_of")[0].eqNullSafe(F.col("_name")), "left_anti")
        plan = plan.unionByName(docs.sparkSession.createDataFrame(solved, f"_of array<string>, _words long, _stretches {stretch}"))
    if whole["n"] <= MAX_SENT:
        plan = F.broadcast(plan)
    placed = running_total(rows, ["_pattern"], ["_order", doc_id, size], size, "_end")
    # A copy counts for the stretch that its middle lies in; copies lie one pass apart.
    middle = f"(_end - `{size}` + `{size}` div 2)"
    until = lambda edge: f"greatest(0L, ceil((x.{edge} - {middle}) / greatest(_words, 1)))"
    picks = f"transform(_stretches, x -> struct(x.source, x.target, x.source_size, {until('high')} - {until('low')} AS copies))"
    return placed.join(plan, F.col("_pattern") == F.col("_of")).select(*docs.columns, F.expr(picks).alias("picks"))
