"""The corpus operators applied to a folder of tables (documents, pages, conversations, ...).

Each function takes the session and the folder and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm import (
    chat_format,
    decontamination,
    near_duplicates,
    personal_data,
    repeated_lines,
    repeated_passages,
    sharding,
    source_mix,
    spot_signatures,
    toxicity,
    url_rules,
)
from orderflow.sources.catalog import table_path

# Default rules on crawled hosts: (host, path, verdict).
CRAWL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from the labelled ones that are not held out."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), 4, 80)


def conversation_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations without their snapshots, as ChatML."""
    return chat_format.format_conversations(_table(spark, tables_dir, "conversations"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document among 40 shards, and its shard once there are 41."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), 40)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, payment cards and phone numbers."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawled page judged by ``CRAWL_RULES``; pages that no rule fits are allowed."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), rules)


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that repeat an earlier one."""
    return repeated_passages.repeated_bytes(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark, also with other figures."""
    return decontamination.contaminated_documents(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.mix_sources(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its likeness to an edited and to another document."""
    return spot_signatures.fingerprint_documents(_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because an earlier document has them, and a checksum of the rest."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
