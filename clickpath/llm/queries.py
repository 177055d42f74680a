"""Corpus jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the table ``documents`` (doc_id, text, lang, source, n_chars) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.decontamination import find_benchmark_items
from clickpath.llm.exact_search import best_matches
from clickpath.llm.filter_audit import audit_filters
from clickpath.llm.language_model import score_texts
from clickpath.llm.license_scan import scan_licenses
from clickpath.llm.mixing import mix_sources
from clickpath.llm.ngram_join import jaccard_components
from clickpath.llm.periodic_runs import find_runs
from clickpath.llm.phrase_dedup import remove_repeated_passages
from clickpath.llm.quality_rules import judge_documents
from clickpath.llm.sharding import number_slots, shard_by_tree
from clickpath.llm.suffix_dedup import remove_repeated_strings
from clickpath.sources.tables import read_table

# Weights that sources get in turn when documents are mixed.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24
WORD_COUNT = r"coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0)"

# Filters by letter: short texts, repetitive texts, texts in capitals, texts with marks of code or tables.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_code_points",
    "D": "n_symbols > 0",
}
REPEATED_TEXT = "E"

# Units in the removed spans.
REMOVED = "aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"


def strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    cut = remove_repeated_strings(read_table(spark, data_dir, "documents"), threshold=50)
    return cut.select(
        "doc_id",
        F.col("n_units").alias("n_bytes"),
        F.expr(REMOVED).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that earlier documents have."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=50)
    return cut.select(
        "doc_id", F.col("n_units").alias("n_words"), F.expr(REMOVED).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources weighted 5, 2, 1 in turn."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.array("source").alias("sources"), F.expr(WORD_COUNT).cast("long").alias("size"))
    pick = F.col("picks")[0]
    return mix_sources(sized, "sources", "size", "doc_id", SOURCE_WEIGHTS).select(
        "doc_id", "size", pick["source_size"].alias("source_size"), pick["target"].alias("target"), (F.col("size") * pick["copies"]).alias("taken")
    )


def sized_texts(docs: DataFrame) -> DataFrame:
    """Documents without their texts: size, checksum, a key of the text, and metadata."""
    return docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key"),
        "lang",
        "source",
    )


def tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes; equal texts share a shard."""
    rows = sized_texts(read_table(spark, data_dir, "documents"))
    placed = shard_by_tree(rows, "size", ["source", "lang", "size"], "text_key", shards=SHARDS)
    return number_slots(placed, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality counts and whether to keep it."""
    judged = judge_documents(read_table(spark, data_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *[f"quality.{c}" for c in counts], "quality.class_distance", "quality.word_distance")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document states."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and its component of near copies."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability under a model learned from six sevenths of the documents."""
    return score_texts(read_table(spark, data_dir, "documents"), training="crc32(CAST(doc_id AS STRING)) % 7 <> 2")


def run_digests(docs: DataFrame) -> DataFrame:
    """Every document's number of periodic runs of words, its longest run, and checksums of all runs and of the text without repetitions."""
    line = "concat_ws(',', r.start, r.length, r.period) || '\\n'"
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS back, -r.period AS down)))")
    found = find_runs(docs, min_length=12).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.down")).alias("period"),
        F.expr("1000 * longest.length div -longest.down").alias("exponent_milli"),
        F.expr(f"sha2(array_join(transform(runs, r -> {line}), ''), 256)").alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each language at every step of every order, with the good and toxic documents lost."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    lost = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}
    return audit_filters(docs, labels, FILTERS, REPEATED_TEXT, lost)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every 50th vector, in steps of 1/256."""
    whole = "transform(embedding, x -> IF(isnan(x) OR abs(x) = double('infinity'), NULL, double(floor(256 * double(x)))))"
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.expr(whole).alias("embedding"))
    found = best_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumn("score", F.col("score").cast("long"))
