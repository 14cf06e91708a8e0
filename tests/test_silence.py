"""Alerts for silent event types: late partitions, restarts and types that never speak."""

from __future__ import annotations

import datetime as dt
import json

from orderflow import jobs
from orderflow.schemas import TABLES
from orderflow.sources.topic import read_topic_stream
from orderflow.streaming.ingest import run_to_end
from orderflow.streaming.silence import SILENT_EVENT_TYPES_SQL, raised_alerts, start_silence_watch

from helpers import assert_same_rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _record(partition, offset, hours, kind):
    value = b"broken" if kind == "broken" else json.dumps({"event_type": kind}).encode()
    return ("t", partition, offset, START + dt.timedelta(hours=hours), 0, None, value)


def _watch(spark, out_dir, *files):
    """Each file of records arrives while the watch is stopped, so every one is a restart."""
    for records in files:
        spark.createDataFrame(records, TABLES["event_messages"]).coalesce(1).write.mode("append").parquet(f"{out_dir}/topic")
        run_to_end(start_silence_watch(read_topic_stream(spark, f"{out_dir}/topic"), f"{out_dir}/out", f"{out_dir}/checkpoint"))
    hours = lambda t: (t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 3600
    alerts = [(r[0], hours(r[1]), hours(r[2])) for r in raised_alerts(spark, f"{out_dir}/out").collect()]
    raised = spark.read.parquet(f"{out_dir}/out/alerts").count()
    return sorted(alerts, key=str), raised


def test_one_alert_per_silence_over_restarts(spark, out_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    alerts, raised = _watch(spark, out_dir,
                            [_record(0, 0, 0, "INFO"), _record(0, 1, 6, "INFO"), _record(0, 2, 6, None)],
                            [_record(0, 3, 12.5, "broken")],
                            [_record(0, 4, 20, "INFO"), _record(0, 5, 20, "broken")],
                            [_record(0, 6, 21, "info")])
    assert alerts == [("INFO", 6, 12), (None, 6, 12)] and raised == 2


def test_a_partition_read_late_withdraws_the_alert(spark, out_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    one = [_record(0, i, h, "INFO") for i, h in enumerate((0, 10, 40))]
    other = [_record(1, i, h, "INFO") for i, h in enumerate((5, 16, 22))]
    both = _watch(spark, out_dir, one, other)
    assert both == ([("INFO", 22, 28)], 3)


def test_same_as_reference(spark, odd):
    assert_same_rows(jobs.silent_event_types(spark, odd), odd, SILENT_EVENT_TYPES_SQL)
