"""Consuming the event topic as a stream: index, rejects, counts, de-duplication.

Every stream here starts from the topic's first record and keeps a checkpoint, so
a stopped query resumes where it stopped and neither loses nor repeats output.
Events and rejects are written through one file sink partitioned by ``kind``
(and ``event_date``), so both outputs of a micro-batch commit together in the
sink's log: a reader sees all of a batch or none of it.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.events import decode_records, event_fields, valid_records
from orderflow.functions.timeutil import utc_date, utc_hour_start
from orderflow.operators.events import with_users
from orderflow.session import keep_state_on_disk

log = logging.getLogger(__name__)

INDEX_COLUMNS = ["doc_id", "partition", "offset", "user_id", "event_type", "message",
                 "event_time", "event_date", "broker_time"]


def indexed_records(records: DataFrame) -> DataFrame:
    """Decode records into index documents (kind 'event') and rejects (kind 'reject').

    Every valid event gets a new unique doc_id, so retried records give separate
    documents; nothing is dropped by time. Per-batch totals are published as the
    observed metric ``ingest``.
    """
    dec = decode_records(records)
    out = dec.select(
        F.when(F.col("valid"), F.lit("event")).otherwise(F.lit("reject")).alias("kind"),
        F.when(F.col("valid"), F.expr("uuid()")).alias("doc_id"),
        "partition", "offset", "user_id", "event_type", "message", "event_seconds",
        "event_time", utc_date(F.col("event_time")).alias("event_date"), "broker_time",
        F.when(~F.col("valid"), F.col("value")).alias("value"), "reason",
        F.when(F.col("valid"), F.col("payload")).alias("payload"))
    return out.observe("ingest", F.count(F.lit(1)).alias("received"),
                       F.count_if(F.col("kind") == "event").alias("indexed"),
                       F.count_if(F.col("kind") == "reject").alias("rejected"))


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_ingest(records: DataFrame, index_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start indexing a record stream into ``index_dir`` (Parquet, by kind and event_date).

    Each micro-batch is gathered by date before the write, so a date gets one file instead of one
    from every task. Adaptive execution splits a date that holds much of the batch.
    """
    writer = (indexed_records(records).hint("rebalance", "kind", "event_date").writeStream.format("parquet")
              .option("checkpointLocation", checkpoint)
              .partitionBy("kind", "event_date")
              .outputMode("append"))
    return _trigger(writer, trigger).start(index_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """The committed event documents of an index folder."""
    return spark.read.parquet(index_dir).where(F.col("kind") == "event").drop("kind")


def read_rejects(spark: SparkSession, index_dir: str) -> DataFrame:
    """The committed rejected records of an index folder, with raw value and reason."""
    return (spark.read.parquet(index_dir).where(F.col("kind") == "reject")
            .select("partition", "offset", "broker_time", "value", "reason"))


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and log its progress."""
    query.awaitTermination()
    for p in query.recentProgress:
        metrics = p.get("observedMetrics") if isinstance(p, dict) else getattr(p, "observedMetrics", None)
        log.info("batch %s: %s", p["batchId"] if isinstance(p, dict) else p.batchId, metrics)
    return query


def start_counts(records: DataFrame, counts_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Record, per micro-batch and topic partition, what was received, indexed and rejected.

    Each batch's counts lie in a folder of their own. A batch that runs again after a crash has
    the same number and records and replaces its own counts. See ``total_counts``.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        (decode_records(batch).groupBy("partition").agg(
            F.count(F.lit(1)).alias("received"), F.count_if("valid").alias("indexed"),
            F.count_if(~F.col("valid")).alias("rejected"), F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"))
         .write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}"))

    writer = records.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def total_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Totals per topic partition over all batches that ``start_counts`` has recorded."""
    return (spark.read.parquet(counts_dir).groupBy("partition")
            .agg(*(F.sum(c).alias(c) for c in ("received", "indexed", "rejected")),
                 F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset")))


def start_session_events(records: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the (user_id, event_type, event_time) of every timed event of a known user.

    Sessions are recomputed over everything kept, so an event counts however
    late it arrives; the stream itself holds no state.
    """
    dec = (valid_records(records).select(*event_fields())
           .where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
           .select("user_id", "event_type", "event_time"))
    writer = (dec.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, trigger).start(out_dir)


def start_dedupe(records: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Index each distinct valid message once, however far apart its copies arrive.

    The state must remember every distinct message for ever, so it is keyed on
    the 32-byte SHA-256 digest of the bytes rather than the bytes themselves
    (a collision is not a practical concern), spread over the shuffle
    partitions and kept in a disk-backed (RocksDB) state store off the heap.
    """
    keep_state_on_disk(records.sparkSession)
    dec = valid_records(records).withColumn("_digest", F.unhex(F.sha2(F.col("value"), 256)))
    distinct = (dec.dropDuplicates(["_digest"])
                .select("value", *event_fields()).drop("event_seconds"))
    writer = (distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, trigger).start(out_dir)


def start_enrich(records: DataFrame, users: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Join each valid event of the stream with the users table (a stream-static join)."""
    dec = valid_records(records).select("partition", "offset", *event_fields())
    writer = (with_users(dec, users).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, trigger).start(out_dir)


def start_hourly_activity(records: DataFrame, out_dir: str, checkpoint: str,
                          delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts by event type, written once the watermark passes; read with ``closed_hours``.

    The watermark follows the earlier of event time and broker time, so one producer with a
    fast clock cannot push it forward and make everyone else's events late. An event stamped
    ahead of the broker is still counted in its own hour: the hour that the watermark closes
    and the event's own hour are both kept, and an hour is complete once all rows before it are.
    """
    keep_state_on_disk(records.sparkSession)
    dec = (valid_records(records)
           .select(*event_fields(), F.col("timestamp").alias("broker_time"))
           .where(F.col("event_time").isNotNull()))
    timed = dec.select(F.least("event_time", "broker_time").alias("_t"),
                       utc_hour_start(F.col("event_time")).alias("window_start"), "event_type")
    counts = (timed.withWatermark("_t", delay)
              .groupBy(F.window("_t", "1 hour").alias("w"), "window_start", "event_type")
              .agg(F.count(F.lit(1)).alias("n_events"))
              .select(F.col("w.end").alias("closed_at"), "window_start", "event_type", "n_events"))
    writer = (counts.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _trigger(writer, trigger).start(out_dir)


def closed_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hours that the live stream has closed: window_start, window_end, event_type, n_events.

    Later hours, for which events stamped ahead of time may be there already, are withheld.
    """
    rows = spark.read.parquet(out_dir)
    end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
    last = rows.agg(F.max("closed_at")).first()[0]
    return (rows.where(end <= F.lit(last)).groupBy("window_start", end.alias("window_end"), "event_type")
            .agg(F.sum("n_events").alias("n_events")))


def late_drops(query: StreamingQuery) -> int:
    """Rows that a query's latest progress reports as too late for its watermark."""
    return sum(op["numRowsDroppedByWatermark"] for p in query.recentProgress
               for op in json.loads(p.json if hasattr(p, "json") else json.dumps(p)).get("stateOperators", []))
