"""Publishing user events built from application logs to the event topic.

One unkeyed JSON message per log document (repeated documents included), with
exactly the fields user_id, event_type (the level as stored), message and
timestamp (exact Unix seconds); NULLs are written as JSON null. The write
returns only after every message is committed, which is the flush. With the
Kafka connector the same frame goes to ``format("kafka")``; here the topic is a
Parquet folder of records, each carrying its source document id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import decode_records, encode_event


def log_events(logs: DataFrame) -> DataFrame:
    """(doc_id, value): the JSON message of each log document."""
    msg = encode_event(F.col("user_id"), F.col("level"), F.col("message"), F.col("timestamp"))
    return logs.select("doc_id", msg.alias("value"))


def publish_logs_as_events(logs: DataFrame, topic_path: str, topic: str = "user_events") -> None:
    (log_events(logs)
     .select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
             F.col("value").cast("binary").alias("value"), F.col("doc_id").alias("source_doc_id"))
     .write.mode("append").parquet(topic_path))


def publish_to_kafka(logs: DataFrame, bootstrap_servers: str, topic: str = "user_events") -> None:
    """The same messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (log_events(logs).select(F.col("value").cast("binary").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


def read_back_published(spark: SparkSession, topic_path: str) -> DataFrame:
    """The published messages decoded with the consumer's rules, by source document."""
    raw = spark.read.parquet(topic_path).select(
        F.col("source_doc_id").alias("doc_id"), "value",
        F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"))
    return decode_records(raw).select("doc_id", "user_id", "event_type", "message",
                                      "event_seconds")


# Reference SQL (DuckDB): one message per log document, its fields as published.
PUBLISH_EVENTS_SQL = """
SELECT doc_id, user_id, level AS event_type, message,
       epoch_us("timestamp") / 1000000.0 AS event_seconds
FROM app_logs
"""
