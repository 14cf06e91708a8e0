"""Reports on events, logs and documents against rows worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

from orderflow import schemas
from orderflow.operators import logs, normalize

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _records(spark):
    """(user, type, seconds from event to broker) at noon; offset 1 repeats offset 0."""
    sent = [(7, "INFO", 2), (7, "INFO", 2), (7, None, 601), (8, "INFO", 600), (None, "info", -1)]
    rows = []
    for offset, (user, kind, lag) in enumerate(sent):
        value = {"user_id": user, "event_type": kind, "message": "m", "timestamp": NOON.timestamp() - lag}
        rows.append(("t", 0, offset, NOON, 0, None, bytearray(json.dumps(value), "utf-8")))
    rows.append(("t", 0, 5, NOON, 0, None, bytearray(b"[1]")))
    rows.append(("t", 0, 6, NOON, 0, None, bytearray(b"[1]")))
    return spark.createDataFrame(rows, schemas.TOPIC_RECORDS)


def test_log_reports(spark):
    rows = [("a", 1, NOON, "ERROR", "x"), ("b", 1, NOON, "ERROR", "x"), ("c", 2, NOON, " error ", "x"),
            ("d", None, NOON, "ERROR", "x"), ("e", 1, None, "ERROR", "y"), ("f", 3, NOON, "INFO", None),
            ("g", 3, NOON, "INFO", None)]
    frame = spark.createDataFrame(rows, schemas.APP_LOGS)
    counts = {(r.level, r.n_logs, r.n_users) for r in logs.level_counts(frame).collect()}
    assert counts == {("ERROR", 4, 2), ("INFO", 2, 1)}
    assert [(r.user_id, r.n_errors) for r in logs.top_error_users(frame).collect()] == [(1, 3), (2, 1)]
    repeated = {(r.user_id, r.message, r.n_copies, r.first_doc_id) for r in logs.repeated_logs(frame).collect()}
    assert repeated == {(1, "x", 2, "a"), (3, None, 2, "f")}
