"""Alerts for event types that stop arriving.

Every micro-batch adds to a small table what it has seen: per event type and stretch of time the
first and last event, and how far the topic has come. A type is silent when more than the limit lies
between two of its events, or between its last event and the end of the topic. Stretches merge in any
order, so a partition that is read late fills the gap it seemed to leave, and its alert is withdrawn.

A batch writes its table in a folder of its own, merged with that of the batch before it. One that
runs again after a crash writes the same, so each silence is raised once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.events import event_fields, valid_records
from orderflow.operators.events import DECODED_EVENTS_SQL

SILENCE_HOURS = 6
_SEEN = "event_type string, stretch bigint, first_seen timestamp, last_seen timestamp, is_clock boolean"


def _merged(seen: DataFrame) -> DataFrame:
    return (seen.groupBy("event_type", "stretch", "is_clock")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
            .select("event_type", "stretch", "first_seen", "last_seen", "is_clock"))


def seen_in(records: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """First and last valid event per type and stretch of ``hours``, and a row for the topic's clock."""
    time = F.col("timestamp")
    stretch = F.floor(F.unix_seconds(time) / (3600 * hours))
    events = valid_records(records).select(event_fields()[1], stretch.alias("stretch"), time.alias("first_seen"),
                                           time.alias("last_seen"), F.lit(False).alias("is_clock"))
    clock = records.select(F.lit(None).cast("string").alias("event_type"), F.lit(0).cast("bigint").alias("stretch"),
                           time.alias("first_seen"), time.alias("last_seen"), F.lit(True).alias("is_clock"))
    return _merged(events.unionByName(clock))


def silences(seen: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """(event_type, last_seen, alert_time): every stretch of more than ``hours`` without an event of a type.

    Types are taken as given, and NULL is one of them. A type is not missed before its first event.
    """
    now = F.lit(seen.where("is_clock").agg(F.max(F.unix_micros("last_seen"))).first()[0]).cast("bigint")
    following = F.lead("first_seen").over(Window.partitionBy("event_type").orderBy("stretch"))
    limit = F.expr(f"INTERVAL {hours} HOURS")
    return (seen.where("NOT is_clock").withColumn("next", following)
            .where(F.coalesce("next", F.timestamp_micros(now)) > F.col("last_seen") + limit)
            .select("event_type", "last_seen", (F.col("last_seen") + limit).alias("alert_time")))


def _seen_up_to(spark: SparkSession, out_dir: str, batch: int) -> DataFrame:
    return spark.read.schema(_SEEN).parquet(f"{out_dir}/seen/batch={batch}")


def start_silence_watch(records: DataFrame, out_dir: str, checkpoint: str, hours: int = SILENCE_HOURS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Watch a record stream; each micro-batch adds its new alerts to ``<out_dir>/alerts``.

    Use one ``out_dir`` with one ``checkpoint``. The tables in ``<out_dir>/seen`` hold a few rows per type and
    day; all but the newest two may be removed.
    """

    def watch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        seen = seen_in(batch, hours)
        known = spark.createDataFrame([], "event_type string, last_seen timestamp, alert_time timestamp")
        if number:
            before = _seen_up_to(spark, out_dir, number - 1)
            seen, known = _merged(seen.unionByName(before)), silences(before, hours)
        seen.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/seen/batch={number}")
        new = silences(_seen_up_to(spark, out_dir, number), hours).alias("n")
        same = F.col("n.event_type").eqNullSafe(F.col("k.event_type")) & (F.col("n.last_seen") == F.col("k.last_seen"))
        new = new.join(known.alias("k"), same, "left_anti")
        new.coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={number}")

    writer = records.writeStream.foreachBatch(watch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def raised_alerts(spark: SparkSession, out_dir: str, hours: int = SILENCE_HOURS) -> DataFrame:
    """The alerts raised so far, one per silence, without those that later records have withdrawn."""
    alerts = spark.read.schema("event_type string, last_seen timestamp, alert_time timestamp, batch bigint").parquet(f"{out_dir}/alerts")
    last = spark.read.schema(f"{_SEEN}, batch bigint").parquet(f"{out_dir}/seen").agg(F.max("batch")).first()[0]
    still = silences(_seen_up_to(spark, out_dir, last), hours).alias("s")
    same = F.col("s.event_type").eqNullSafe(F.col("a.event_type")) & (F.col("s.last_seen") == F.col("a.last_seen"))
    return still.join(alerts.alias("a"), same, "left_semi")


# Reference SQL (DuckDB): the gaps between the valid events of a type, and up to the newest record.
SILENT_EVENT_TYPES_SQL = DECODED_EVENTS_SQL + """,
g AS (SELECT event_type, broker_time, LEAD(broker_time) OVER (PARTITION BY event_type ORDER BY broker_time) AS following FROM ev)
SELECT event_type, broker_time AS last_seen, broker_time + INTERVAL 6 HOURS AS alert_time
FROM g WHERE COALESCE(following, (SELECT MAX("timestamp") FROM event_messages)) > broker_time + INTERVAL 6 HOURS
"""
