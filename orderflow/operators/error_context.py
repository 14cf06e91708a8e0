"""What a user did last before an error: an as-of join of error logs with the event topic.

Logs and events of a user meet in slices of one minute, where a sorted window finds the last
event before each log. The last event of all earlier slices comes from a summary with one row
per user and minute. So a user who writes a large share of both sides is spread over time, and
no task sorts a user's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.timeutil import seconds_between
from orderflow.operators.events import DECODED_EVENTS_SQL, decode_events
from orderflow.operators.logs import error_logs

_SLICE_MICROS = 60_000_000
# The order in which events follow each other, then what is reported of them.
_EVENT = ["event_time", "broker_time", "partition", "offset", "event_type", "message"]


def error_context(logs: DataFrame, records: DataFrame) -> DataFrame:
    """One row per error log with the latest event of its user at or before its time.

    Among events of the same time the one appended last counts, then the greatest partition
    and offset. Logs without a user, a time or an earlier event have NULLs in the event's place.
    """
    errors = error_logs(logs).select("doc_id", "user_id", F.col("timestamp").alias("error_time"),
                                     F.col("message").alias("error_message"))
    placed = errors.where("user_id IS NOT NULL AND error_time IS NOT NULL")
    events = decode_events(records).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    both = (placed.withColumn("at", F.col("error_time"))
            .unionByName(events.select("user_id", F.col("event_time").alias("at"),
                                       F.struct(*_EVENT).alias("event")), allowMissingColumns=True)
            .withColumn("slice", F.floor(F.unix_micros("at") / F.lit(_SLICE_MICROS))))
    earlier = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = (both.groupBy("user_id", "slice").agg(F.max("event").alias("last"))
               .select("user_id", "slice", F.last("last", ignorenulls=True).over(earlier).alias("before")))
    # Events come before logs of the same instant.
    inside = (Window.partitionBy("user_id", "slice").orderBy("at", F.col("event").isNull(), "event")
              .rowsBetween(Window.unboundedPreceding, 0))
    found = (both.withColumn("here", F.last("event", ignorenulls=True).over(inside))
             .where("event IS NULL").join(summary, ["user_id", "slice"])
             .select(*errors.columns, F.coalesce("here", "before").alias("event")))
    others = errors.where("user_id IS NULL OR error_time IS NULL")
    return (found.unionByName(others, allowMissingColumns=True)
            .select("doc_id", "user_id", "error_time", "error_message", "event.partition", "event.offset",
                    "event.event_time", "event.event_type", F.col("event.message").alias("event_message"),
                    seconds_between(F.col("error_time"), F.col("event.event_time")).alias("seconds_before")))


ERROR_CONTEXT_SQL = DECODED_EVENTS_SQL + """,
l AS (SELECT doc_id, user_id, "timestamp" AS error_time, message AS error_message FROM app_logs
      WHERE upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) = 'ERROR'),
best AS (
  SELECT l.doc_id, arg_max(struct_pack(p := ev."partition", o := ev."offset", t := ev.event_time,
                                       y := ev.event_type, m := ev.message),
                           (ev.event_time, ev.broker_time, ev."partition", ev."offset")) AS e
  FROM l JOIN ev ON l.user_id = ev.user_id AND epoch_us(ev.event_time) <= epoch_us(l.error_time)
  GROUP BY l.doc_id)
SELECT l.doc_id, l.user_id, l.error_time, l.error_message, e.p AS "partition", e.o AS "offset",
       e.t AS event_time, e.y AS event_type, e.m AS event_message,
       (epoch_us(l.error_time) - epoch_us(e.t)) / 1e6 AS seconds_before
FROM l LEFT JOIN best USING (doc_id)
"""
