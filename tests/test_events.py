"""Decoding topic records, publishing events and searching messages."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pytest

from orderflow import schemas
from pyspark.sql import functions as F

from orderflow.functions.events import checked_records, decode_records, event_fields, rejected_records, valid_records
from orderflow.operators import logs
from orderflow.plans import publishing

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up topic records: valid events, odd but valid ones and every kind of reject.
VALUES = {
    0: b'{"user_id": 7, "event_type": "INFO", "message": "ok", "timestamp": 1704067207.123456}',
    1: b'{"user_id": null, "event_type": null, "message": null, "timestamp": null}',
    2: b'{"event_type": "AUDIT", "source": "web", "attrs": {"a": [1, 2]}}',
    3: '{"user_id": 8, "message": "sesi\\u00f3n café", "timestamp": 1704067200}'.encode(),
    10: b'{"user_id": "8", "event_type": "INFO"}',
    11: b'{"user_id": 1.5}',
    12: b'{"user_id": 1e3}',
    13: b'{"timestamp": "yesterday"}',
    14: b'{"message": 5}',
    15: b'{bad',
    16: b'[1]',
    17: b'null',
    18: b'42',
    19: b'"just text"',
    20: b'',
    21: b'\xff\xfe{"user_id": 1}',
    22: b'{"user_id": 1, "event_type": "INF',
    23: None,
    24: b'{"user_id": 1} {"user_id": 2}',
}
VALID = {0, 1, 2, 3}


@pytest.fixture()
def records(spark):
    rows = [("user_events", 0, off, T0 + dt.timedelta(seconds=off), 0, None, v)
            for off, v in VALUES.items()]
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_checked_records_give_the_same_events_and_rejects(records):
    def both(r):
        return (sorted(map(str, valid_records(r).select("topic", "offset", "value", *event_fields()).collect())),
                sorted(map(str, rejected_records(r).collect())))

    repeated = records.unionAll(records.where("offset % 2 = 0"))
    assert both(checked_records(repeated)) == both(repeated)


def test_publish_then_decode_round_trips(spark, out_dir):
    ts = dt.datetime(2024, 3, 1, 12, 0, 0, 654321, tzinfo=dt.timezone.utc)
    app_logs = spark.createDataFrame([
        ("d1", 3, ts, "ERROR", "Fallo al pagar"),
        ("d2", None, None, None, None),
        ("d3", 4, ts, " info", "línea\nsegunda"),
    ], schemas.APP_LOGS)
    publishing.publish_logs_as_events(app_logs, out_dir)
    back = {r.doc_id: r for r in publishing.read_back_published(spark, out_dir).collect()}
    assert set(back) == {"d1", "d2", "d3"}
    assert (back["d1"].user_id, back["d1"].event_type, back["d1"].message) == (3, "ERROR",
                                                                               "Fallo al pagar")
    assert back["d1"].event_seconds == pytest.approx(ts.timestamp(), abs=1e-6)
    assert back["d2"].user_id is None and back["d2"].event_seconds is None
    assert back["d3"].message == "línea\nsegunda" and back["d3"].event_type == " info"


def test_word_search_rules(spark):
    nfd = unicodedata.normalize("NFD", "Sesión cerrada")
    app_logs = spark.createDataFrame([
        ("a", 1, None, "INFO", "Sesión cerrada"),
        ("b", 1, None, "INFO", nfd),
        ("c", 1, None, "INFO", "sesion cerrada"),
        ("d", 1, None, "INFO", "Subsesión"),
        ("e", 1, None, "INFO", None),
        ("f", 1, None, "INFO", "error\nSESIÓN:2"),
    ], schemas.APP_LOGS)
    found = {r.doc_id for r in logs.search_logs(app_logs, "sesión").collect()}
    assert found == {"a", "b", "f"}
    found = {r.doc_id for r in logs.search_logs(app_logs, unicodedata.normalize("NFD", "SESIÓN"))
             .collect()}
    assert found == {"a", "b", "f"}


def test_decode_plan_has_no_python(records):
    plan = decode_records(records)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_event_times_far_from_now(spark):
    values = {"1000000000000": 1_000_000_000_000_000_000, "-12.5": -12_500_000, "99999999999999": None, "1e300": None}
    rows = [(f'{{"timestamp": {v}}}'.encode(), v) for v in values]
    records = spark.createDataFrame(rows, "value binary, name string").withColumn("timestamp", F.current_timestamp())
    got = decode_records(records).select("name", "valid", F.unix_micros("event_time").alias("t")).collect()
    assert {r["name"]: r["t"] for r in got} == values and all(r["valid"] for r in got)


def test_the_last_of_repeated_fields_counts(spark, out_dir):
    from orderflow.schemas import TABLES
    from orderflow import jobs

    value = b'{"user_id": 1, "event_type": "a", "user_id": 2}'
    row = ("user_events", 0, 0, dt.datetime(2024, 1, 1), 0, None, value)
    spark.createDataFrame([row], TABLES["event_messages"]).write.parquet(f"{out_dir}/event_messages.parquet")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    assert [r["user_id"] for r in jobs.decode_events(spark, out_dir).collect()] == [2]
    assert [r["user_id"] for r in jobs.ingest_event_stream(spark, out_dir).collect()] == [2]
