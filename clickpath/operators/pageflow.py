"""Page flow: transitions between consecutive pages of a session and their rates.

A session's rows are ordered by ``action_time`` compared as text, then by the
collector offset ``seq``. Every consecutive pair of rows is a transition, formed
over all rows of the session before any filter, so 3 -> 20 -> 4 is not a 3 -> 4
step. The single-hop rate of a step a -> b is the number of a -> b transitions
divided by the number of rows on page a (every action type, reloads and
session ends included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.functions.actions import event_time
from clickpath.operators.categories import rank_top
from clickpath.operators.sequence import HOUR_PREFIX, sequence_rows
from clickpath.schema import DEFAULT_PATH

SESSION_KEYS = ["session_id"]
SESSION_ORDER = ["action_time", "seq"]


def page_transitions(
    actions: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    order: Sequence[str] = SESSION_ORDER,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every pair of consecutive rows of a group: keys, step, from_page, to_page.

    ``step`` is the position of the pair's first row; ``carry`` columns of the
    first row ride along (e.g. its ``date``). A group of k rows gives k - 1 pairs.
    """
    seq = sequence_rows(actions, keys, order, ["page_id"], keep=carry)
    return seq.where(~F.col("is_last")).select(
        *keys,
        "step",
        F.col("page_id").alias("from_page"),
        F.col("next_page_id").alias("to_page"),
        *carry,
    )


def transition_counts(transitions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each directed (from_page, to_page) pair, per ``keys``."""
    return transitions.groupBy(*keys, "from_page", "to_page").agg(F.count("*").alias("transitions"))


def count_transitions(
    actions: DataFrame,
    by: Sequence[str] = (),
    keys: Sequence[str] = SESSION_KEYS,
    order: Sequence[str] = SESSION_ORDER,
) -> DataFrame:
    """``transition_counts`` of all pairs of consecutive rows, without listing the pairs.

    Groups are cut into hourly pieces, so that a crawler's session is spread over many tasks. Pairs are counted inside
    each piece; its last row also carries the piece's first page. These ends, one for each piece, are then put in order and give the
    pairs between pieces. The log is read, shuffled and ordered once; everything after is small.
    ``by`` are columns of a pair's first row.
    """
    cols = list(dict.fromkeys([*keys, *order, "page_id", *by]))
    rows = actions.select(*cols).withColumn("_piece", F.substring(order[0], 1, HOUR_PREFIX))
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order)
    first = F.first("page_id").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    pairs = rows.select("*", F.lead("page_id").over(inside).alias("to_page"), first.alias("_first"))
    end = F.when(F.col("to_page").isNull(), F.struct(*keys, "_piece", "_first")).alias("_end")
    counts = pairs.select(*by, F.col("page_id").alias("from_page"), "to_page", end).groupBy(*by, "from_page", "to_page", "_end").agg(F.count("*").alias("n"))
    # Counts from inside a piece have no end; each is alone in its partition of this window.
    alone = [F.when(F.col("_end").isNull(), F.col(c)) for c in (*by, "from_page", "to_page")]
    across = Window.partitionBy(*[F.col(f"_end.{k}") for k in keys], *alone).orderBy("_end._piece")
    joined = counts.withColumn("to_page", F.coalesce("to_page", F.lead("_end._first").over(across)))
    return joined.where(F.col("to_page").isNotNull()).groupBy(*by, "from_page", "to_page").agg(F.sum("n").alias("transitions"))


def page_visits(actions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per page (and ``keys``), any action type: the conversion denominator."""
    return actions.groupBy(*keys, "page_id").agg(F.count("*").alias("visits"))


def path_actions(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Rows on a page of ``path`` (page ids compared as 64-bit integers): the visit denominator's input."""
    return actions.where(F.col("page_id").isin(sorted({int(p) for p in path})))


def path_transitions(transitions: DataFrame, edges: DataFrame) -> DataFrame:
    """Transitions that are a step of the path (a semi join with its small edge list)."""
    return transitions.join(F.broadcast(edges), ["from_page", "to_page"], "left_semi")


def conversion_rates(step_counts: DataFrame) -> DataFrame:
    """``rate = transitions / visits`` as an unrounded double."""
    return step_counts.withColumn("rate", F.col("transitions") / F.col("visits"))


def path_edges(spark: SparkSession, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """The distinct adjacent pairs of a page path; fewer than two pages give none."""
    pairs = sorted({(int(a), int(b)) for a, b in zip(path, path[1:])})
    return spark.createDataFrame(pairs, "from_page long, to_page long")


def stored_path_edges(page_paths: DataFrame) -> DataFrame:
    """(path_id, from_page, to_page) for every stored path: pages at consecutive steps.

    Stored rows equal in (path_id, step) are copies, so they are dropped first.
    """
    steps = page_paths.select("path_id", "step", "page_id").dropDuplicates(["path_id", "step"])
    w = Window.partitionBy("path_id").orderBy("step")
    return (
        steps.withColumn("to_page", F.lead("page_id").over(w))
        .where(F.col("to_page").isNotNull())
        .select("path_id", F.col("page_id").alias("from_page"), "to_page")
        .distinct()
    )


def step_conversion(counts: DataFrame, visits: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Counts of the wanted steps, joined with their source page's visits.

    ``edges`` holds (edge keys..., from_page, to_page); ``keys`` are extra
    grouping columns shared by counts and visits (such as a day or file).
    The joins run on aggregates whose size is bounded by the number of page pairs.
    """
    wanted = counts.join(edges, ["from_page", "to_page"])
    joined = wanted.join(
        visits.withColumnRenamed("page_id", "from_page"), [*keys, "from_page"], "inner"
    )
    return conversion_rates(joined)


def page_conversion(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Single-hop conversion of each step of ``path``: transitions, visits, rate."""
    spark = actions.sparkSession
    edges = path_edges(spark, path)
    visits = page_visits(path_actions(actions, path))
    out = step_conversion(path_transitions(count_transitions(actions), edges), visits, edges)
    return out.select("from_page", "to_page", "transitions", "visits", "rate")


def page_transition_rates(actions: DataFrame) -> DataFrame:
    """Rate of every observed transition, not only those of a path."""
    counts = count_transitions(actions)
    visits = page_visits(actions).withColumnRenamed("page_id", "from_page")
    return conversion_rates(counts.join(visits, "from_page")).select(
        "from_page", "to_page", "transitions", "visits", "rate"
    )


def page_conversion_all_paths(actions: DataFrame, page_paths: DataFrame) -> DataFrame:
    """Single-hop conversion for every stored path at once, one scan of the log."""
    edges = stored_path_edges(page_paths)
    counts = count_transitions(actions)
    visits = page_visits(actions).withColumnRenamed("page_id", "from_page")
    joined = edges.join(counts, ["from_page", "to_page"]).join(visits, "from_page")
    return conversion_rates(joined).select("path_id", "from_page", "to_page", "transitions", "visits", "rate")


def page_conversion_per_day(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Path conversion day by day; a transition counts on the date of its first row.

    Sessions are ordered whole, across days; only the counting is per day.
    """
    spark = actions.sparkSession
    edges = path_edges(spark, path)
    pages = sorted({int(p) for p in path})
    visits = page_visits(actions.where(F.col("page_id").isin(pages)), ["date"])
    out = step_conversion(count_transitions(actions, by=["date"]), visits, edges, ["date"])
    return out.select("date", "from_page", "to_page", "transitions", "visits", "rate")


def path_cumulative_conversion(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Running product of the single-hop rates along ``path``, step by step.

    A step without transitions has rate 0, so every later cumulative rate is 0.
    The window holds len(path) - 1 rows, one per step of the parameter.
    """
    spark = actions.sparkSession
    steps = spark.createDataFrame(
        [(k + 1, int(a), int(b)) for k, (a, b) in enumerate(zip(path, path[1:]))],
        "step long, from_page long, to_page long",
    )
    rates = page_conversion(actions, path).select("from_page", "to_page", "rate")
    joined = steps.join(F.broadcast(rates), ["from_page", "to_page"], "left").withColumn(
        "rate", F.coalesce(F.col("rate"), F.lit(0.0))
    )
    upto = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = F.product("rate").over(upto)
    return joined.select("step", "from_page", "to_page", "rate", cumulative.alias("cumulative_rate"))


def page_dwell_times(actions: DataFrame) -> DataFrame:
    """How long visitors stay on each page: seconds from a row to the next row of its session.

    A stay is timed when both times are readable and the next is not earlier; the others
    are only counted. Equal lengths are counted before the median is taken.
    """
    rows = sequence_rows(actions, SESSION_KEYS, SESSION_ORDER, ["page_id", "action_time"])
    length = F.unix_seconds(event_time("next_action_time")) - F.unix_seconds(event_time("action_time"))
    stays = rows.where(~F.col("is_last")).select("page_id", length.alias("seconds"))
    lengths = stays.groupBy("page_id", F.when(F.col("seconds") >= 0, F.col("seconds")).alias("seconds")).agg(F.count("*").alias("n"))
    timed = F.when(F.col("seconds").isNotNull(), F.col("n")).otherwise(F.lit(0))
    return lengths.groupBy("page_id").agg(
        F.sum(timed).alias("timed_stays"),
        F.sum(F.col("n") - timed).alias("untimed_stays"),
        (F.sum(F.col("seconds") * F.col("n")) / F.nullif(F.sum(timed), F.lit(0))).alias("mean_seconds"),
        F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"),
    )


# Steps of a session whose walks are read in one task.
WALK_STEPS = 10_000


def frequent_page_paths(actions: DataFrame, length: int = 6, n: int = 10, chunk: int = WALK_STEPS) -> DataFrame:
    """The ``n`` paths of ``length`` consecutive pages that most sessions walk.

    A session is cut into chunks of steps. The first steps of a chunk are also given to
    the one before it, whose last walks need them, so a long session is spread
    over many tasks and loses no walk.
    """
    steps = sequence_rows(actions, SESSION_KEYS, SESSION_ORDER, keep=["page_id"]).select("session_id", "step", "page_id")
    own = F.floor((F.col("step") - 1) / chunk)
    needed = F.when((own > 0) & ((F.col("step") - 1) % chunk < length - 1), F.array(own, own - 1)).otherwise(F.array(own))
    dealt = steps.select("*", own.alias("own"), F.explode(needed).alias("chunk"))
    ahead = Window.partitionBy("session_id", "chunk").orderBy("step")
    pages = [F.col("page_id"), *[F.lead("page_id", i).over(ahead) for i in range(1, length)]]
    walks = dealt.select("session_id", "own", "chunk", *[p.cast("string").alias(f"_{i}") for i, p in enumerate(pages)])
    path = F.concat_ws("-", *[f"_{i}" for i in range(length)]).alias("path")
    walked = walks.where((F.col("own") == F.col("chunk")) & F.col(f"_{length - 1}").isNotNull()).select("session_id", path)
    by_session = walked.groupBy("path", "session_id").agg(F.count("*").alias("n"))
    counts = by_session.groupBy("path").agg(F.count("*").alias("sessions"), F.sum("n").alias("walks"))
    ranked = rank_top(counts, n, [F.col("sessions").desc(), F.col("walks").desc(), F.col("path").asc()])
    return ranked.select("rank", "path", "sessions", "walks")
