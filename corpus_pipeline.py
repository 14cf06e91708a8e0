"""From raw documents to training shards.

Each stage takes the documents that the one before it kept and returns those it keeps:
toxic documents go, one of each group of near duplicates stays, documents that hold benchmark
items go, sources are mixed to their target weights, and what is left is dealt to shards.
``run`` writes each stage as a Parquet table in the shared work folder and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.decontamination import contaminated_documents
from orderflow.llm.joins import checked_broadcast, join_ids
from orderflow.llm.near_duplicates import near_duplicate_groups
from orderflow.llm.sharding import with_shards
from orderflow.llm.source_mix import mix_plan, mix_rows, source_targets, with_copies
from orderflow.llm.toxicity import score_toxicity
from orderflow.session import written
from orderflow.sources.catalog import table_path

SHARDS = 40
MIX_SEED = 17
MIX_BLOCK_WORDS = 1000


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` but those whose doc_id is in ``ids``; documents without an id stay."""
    return docs.join(checked_broadcast(written(ids.distinct(), name)), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return _without(docs, score_toxicity(docs, labels).where("predicted = 1").select("doc_id"), "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80% of its
    five-word shingles, once if its row repeats."""
    left = _without(docs, near_duplicate_groups(docs).where("NOT kept").select("doc_id"), "duplicates")
    again = written(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "again")
    once = join_ids(left, again, "doc_id").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return left.join(checked_broadcast(again), "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, also with other figures or names."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, contaminated_documents(docs, benchmark).select("doc_id"), "leaks")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat whole documents (twice at most) until each source has its share of words."""
    rows = mix_rows(docs, MIX_SEED, MIX_BLOCK_WORDS)
    slim = written(rows.select("source", "mix_size", "mix_shard", "mix_long", "mix_order"), "mix-rows")
    targets = written(source_targets(slim.groupBy("source").agg(F.sum("mix_size").alias("source_size"))), "targets")
    taken = with_copies(rows, mix_plan(slim, MIX_BLOCK_WORDS, targets)).where("mix_copies > 0")
    return (taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
            .select(*docs.columns))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard``, which follows from doc_id alone, so all copies of a document share it."""
    return with_shards(docs, "doc_id", shard=SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the sharded documents."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
