"""Turn raw documents into sharded training data.

Each stage takes (spark, docs, data_dir), decides on every document it is given and returns
what is left. ``run`` writes each result to the cluster's shared folder and reads it again, so a
failed stage starts from the one before. Document ids should be unique; columns may be null and have any names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.decontamination import find_benchmark_items
from clickpath.llm.mixing import mix_sources
from clickpath.llm.ngram_join import jaccard_components
from clickpath.llm.quality_rules import judge_documents
from clickpath.llm.queries import SOURCE_WEIGHTS, WORD_COUNT
from clickpath.llm.sharding import shard_by_tree
from clickpath.session import run_dir
from clickpath.sources.tables import read_table

# Bytes of text that a shard should reach.
SHARD_BYTES = 256_000_000


def whole(docs: DataFrame, *columns) -> DataFrame:
    """Each document as one column ``doc``, which no working column can clash with, beside those that a stage needs."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def keep_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judge_documents(whole(docs, "text", "lang")).where("quality.kept").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    copies = jaccard_components(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the table ``benchmark``."""
    leaks = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: up to three times, or not at all.

    Rows that share an id, or have none, are taken equally often: what the mix takes of them on average.
    """
    sized = docs.select("doc_id", F.array("source").alias("sources"), F.expr(WORD_COUNT).cast("long").alias("size"))
    copies = F.bround(F.avg(F.col("picks")[0]["copies"])).cast("int").alias("copies")
    picked = mix_sources(sized, "sources", "size", "doc_id", SOURCE_WEIGHTS).groupBy("doc_id").agg(copies).where("copies > 0")
    taken = whole(docs).join(picked, F.col("doc.doc_id").eqNullSafe(picked.doc_id))
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard; shards have nearly equal bytes and documents that are alike. An earlier ``shard`` is replaced."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size")
    text_key = F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("text_key")
    placed = shard_by_tree(whole(docs, size, text_key, "source", "lang"), "size", ["source", "lang", "size"], "text_key", target_bytes=SHARD_BYTES)
    return placed.select(*[F.col("doc")[c].alias(c) for c in docs.columns if c != "shard"], "shard")


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the table ``documents`` of a data folder."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
