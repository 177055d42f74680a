"""Show how filters of documents overlap: what each would remove in every order in which they can be applied.

1. ``measure_texts`` counts what the filters look at in one pass over the bytes of a text. The pass is a transducer: a
   table gives, for the state (inside a word or not) and the next byte, what to count. The state after a byte depends on
   that byte alone, so the table is applied to all bytes of many texts at once. The spans of the words it emits go into a hash table
   that compares their bytes, which gives the exact number of distinct words.
2. ``audit_filters`` reduces the documents to counts by the set of filters they fail. These few rows hold all that the
   orders need, so no order looks at documents again.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.llm.pieces import NO_ID
from clickpath.llm.textarrays import BYTE_CODES, WORD_BYTE, RunningCodes, gather, mix, text_slices

# What the transducer reports for a byte.
WORD_STARTS, WORD_ENDS, CAPITAL, CODE_POINT, SYMBOL = (1 << bit for bit in range(5))
COUNTS = ("n_words", "n_distinct_words", "n_capitals", "n_code_points", "n_symbols")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def transitions(symbols: str) -> np.ndarray:
    """The transducer's table: reports by state (0 outside a word, 1 inside) and byte of UTF-8 text."""
    table = np.zeros((2, 256), dtype=np.uint8)
    table[0, WORD_BYTE] |= WORD_STARTS
    table[1, ~WORD_BYTE] |= WORD_ENDS
    table[:, ord("A") : ord("Z") + 1] |= CAPITAL
    table[:, :0x80] |= CODE_POINT
    table[:, 0xC0:] |= CODE_POINT  # bytes 80 to BF continue a character
    table[:, list(symbols.encode("ascii"))] |= SYMBOL
    return table


def first_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For every word, whether it is entered into the hash table, that is, whether its text had no equal word yet.

    All words look for their slots at once. A word that finds another one there takes the next slot of its own
    sequence, unless the two are equal byte by byte.
    """
    codes = mix(RunningCodes(BYTE_CODES[data]).between(starts, ends) + text.astype(np.uint64) * _STEP)
    slots = 1 << (2 * len(starts)).bit_length()
    slot, step = (codes % np.uint64(slots)).astype(np.int64), (codes >> np.uint64(40)).astype(np.int64) | 1
    table = np.full(slots, -1)
    entered = np.zeros(len(starts), dtype=bool)
    length = ends - starts
    waiting = np.arange(len(starts))
    while len(waiting):
        at = slot[waiting]
        free = np.flatnonzero(table[at] < 0)[::-1]  # of several words, the first is written last and stays
        table[at[free]] = waiting[free]
        holder = table[at]
        entered[waiting[holder == waiting]] = True
        alike = np.flatnonzero((codes[holder] == codes[waiting]) & (length[holder] == length[waiting]) & (text[holder] == text[waiting]))
        one, other, size = waiting[alike], holder[alike], length[waiting[alike]]
        differs = np.concatenate(([0], np.cumsum(gather(data, starts[one], size) != gather(data, starts[other], size))))
        until = np.cumsum(size)
        done = np.zeros(len(waiting), dtype=bool)
        done[alike[differs[until] == differs[until - size]]] = True
        waiting = waiting[~done]
        slot[waiting] = (slot[waiting] + step[waiting]) % slots
    return entered


def measure(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> list[np.ndarray]:
    """The COUNTS of every text."""
    inside = WORD_BYTE[data]
    state = np.zeros(len(data), dtype=np.intp)
    state[1:] = inside[:-1]
    state[offsets[:-1][offsets[:-1] < len(data)]] = 0
    reports = table.ravel()[state * 256 + data]
    marks = np.zeros(len(data) + 1, dtype=bool)
    marks[:-1] = reports & WORD_ENDS > 0
    last = offsets[1:][np.diff(offsets) > 0]
    marks[last[inside[last - 1]]] = True  # the end of a text ends its last word
    starts, ends = np.flatnonzero(reports & WORD_STARTS), np.flatnonzero(marks)
    text = np.searchsorted(offsets, starts, "right") - 1
    distinct = np.bincount(text[first_words(data, starts, ends, text)], minlength=len(offsets) - 1)
    count = lambda kind: np.diff(np.concatenate(([0], np.cumsum(reports & kind > 0)))[offsets])
    return [count(WORD_STARTS), distinct, count(CAPITAL), count(CODE_POINT), count(SYMBOL)]


def measure_texts(docs: DataFrame, symbols: str = "#$%&*|", text: str = "text") -> DataFrame:
    """The rows with their text replaced by n_words, n_distinct_words, n_capitals (A-Z), n_code_points and n_symbols.

    Words are compared as they are. A null text is empty. Columns named like a count are replaced too.
    """
    table = transitions(symbols)
    others = [f for f in docs.schema if f.name != text and f.name not in COUNTS]

    def run(batches):
        for rows, data, offsets in text_slices(batches, text=len(others)):
            counts = [pa.array(n, pa.int64()) for n in measure(data, offsets, table)]
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *counts], [f.name for f in others] + list(COUNTS))

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"{name} long" for name in COUNTS])
    return docs.select(*[F.col(f"`{f.name}`") for f in others], F.col(text)).mapInArrow(run, schema)


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    rules: dict[str, str],
    repeats: str,
    lost: dict[str, str],
    part: str = "lang",
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """What each filter does at each step of every order of the filters, for every value of ``part``.

    ``rules`` names filters by one letter and gives the SQL condition on the COUNTS under which a document fails; ``repeats`` is
    the letter of one more filter, which a document fails if one with a smaller id has the same text. ``lost`` names
    further counts of removed documents by a condition on the columns of ``labels``, which also has ``doc_id``.

    Returns part (null: empty), filter_order, step, kept (after the step), removed (by it), redundant (failing it, but removed before),
    unique_fails (failing no other filter), the counts of ``lost``, and shapley: what the filter removes, summed over all orders.

    All orders are listed, so there should be six filters at most. A null text is empty and a null id the smallest.
    Of rows equal in text that share the smallest id, one is the first. A document with several labels meets a condition if one of them does.
    """
    key = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(int(NO_ID))).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), key.alias("key"), F.col(text).alias("text"))
    fails = F.concat(*[F.expr(f"IF({condition}, '{letter}', '')") for letter, condition in rules.items()])
    judged = measure_texts(rows).select("id", "part", "key", fails.alias("fails"))
    met = [F.max(F.coalesce(F.expr(condition), F.lit(False))).alias(name) for name, condition in lost.items()]
    marks = labels.where(F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).cast("long").alias("id")).agg(*met)
    marked = judged.join(marks, "id", "left").fillna(False, list(lost))

    # Copies of a text become one row for each part and label before they are compared, however many there are.
    group = ["part", "fails", *lost]
    copies = marked.groupBy("key", *group).agg(F.count("*").alias("n"), F.min("id").alias("least"))
    texts = copies.groupBy("key").agg(F.collect_list(F.struct("least", *group, "n")).alias("copies"), F.min(F.struct("least", *group)).alias("first"))
    own = texts.select("first", F.explode("copies").alias("c")).select("c.*", F.expr(f"int(struct(c.least, {', '.join(f'c.{g}' for g in group)}) = first)").alias("new"))
    apart = F.explode(F.array(F.struct(F.col("fails"), F.col("new").cast("long").alias("n")), F.struct(F.concat("fails", F.lit(repeats)).alias("fails"), (F.col("n") - F.col("new")).alias("n"))))
    cube = own.select("part", *lost, apart.alias("x")).groupBy("part", *lost, "x.fails").agg(F.sum("x.n").alias("n"))

    letters = [*rules, repeats]
    orders = ["".join(order) for order in permutations(letters)]
    steps = cube.withColumn("filter_order", F.explode(F.lit(orders))).select("*", F.posexplode(F.split("filter_order", "")).alias("at", "letter"))
    steps = steps.withColumn("here", F.contains("fails", "letter")).withColumn("before", F.expr("translate(fails, substring(filter_order, 1, at), '') <> fails"))
    total = lambda condition, name: F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).alias(name)
    # A document is removed by the first of the filters it fails, and each of them comes first equally often.
    share = F.when(F.col("here"), F.col("n") * len(orders) / F.length("fails")).otherwise(0)
    return steps.groupBy("part", "filter_order", (F.col("at") + 1).alias("step")).agg(
        total("NOT here AND NOT before", "kept"),
        total("here AND NOT before", "removed"),
        total("here AND before", "redundant"),
        total("here AND length(fails) = 1", "unique_fails"),
        *[total(f"here AND NOT before AND `{name}`", name) for name in lost],
        F.sum(share).cast("long").alias("shapley"),
    )
