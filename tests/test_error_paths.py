"""Frequent sequences before errors, against all subsequences of paths built in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from collections import Counter

from orderflow import schemas
from orderflow.operators.error_paths import error_paths, frequent_sequences

START = 1_700_000_000


def _records(spark, values):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("t", 0, i, at, 0, None, v) for i, v in enumerate(values)], schemas.TOPIC_RECORDS)


def _event(user, seconds, message, kind="INFO"):
    return json.dumps({"user_id": user, "event_type": kind, "message": message, "timestamp": START + seconds}).encode()


def _expected(values, min_share=0.01):
    users = {}
    for value in set(values):
        event = json.loads(value)
        users.setdefault(event["user_id"], []).append((event["timestamp"], value, event))
    paths = []
    for events in users.values():
        path, last = [], None
        for at, _, event in sorted(events, key=lambda e: e[:2]):
            if last is not None and at - last >= 1800:
                path = []
            last = at
            if (event["event_type"] or "").strip().upper() == "ERROR":
                paths.append(path)
                path = []
            elif event["message"] is not None:
                path = [*path, event["message"]]
    paths = [p for p in paths if p]
    counts = Counter(s for p in paths for s in {c for n in range(1, len(p) + 1) for c in itertools.combinations(p, n)})
    return {s: n for s, n in counts.items() if n >= 2 and n >= min_share * len(paths)}


def test_same_as_all_subsequences(spark):
    rng = random.Random(5)
    values = []
    for user in range(12):
        at = 0
        for _ in range(150):
            # Some events share a time, some gaps are exactly as long as the one that ends a path.
            at += rng.choice([0, 1, 60, 700, 1799, 1800, 5000])
            values.append(_event(user, at, rng.choice(["in", "look", "buy", "pay", None]), rng.choice(["INFO"] * 3 + [" error", None])))
    values += rng.sample(values, 200)
    got = error_paths(_records(spark, values)).collect()
    assert {tuple(r.steps): r.n_paths for r in got} == _expected(values) and len(got) > 50


def test_numbers_do_not_matter_and_the_error_is_no_step(spark):
    values = [_event(u, t, m, k) for u in (1, 2) for t, m, k in
              [(0, f"order {u}", "INFO"), (9, "failed", "ERROR"), (10, "after", "INFO")]]
    got = error_paths(_records(spark, [*values, None, b"{", values[0]])).collect()
    assert [tuple(r) for r in got] == [(["order #"], 2)]


def test_share_is_exact(spark):
    # One per cent of 700 paths is 7, although 0.01 * 700 is a little more as a double.
    paths = [(["rare"],)] * 7 + [(["rarer"],)] * 6 + [([f"only {i}"],) for i in range(687)]
    got = frequent_sequences(spark.createDataFrame(paths, "steps array<string>")).collect()
    assert [tuple(r) for r in got] == [(["rare"], 7)]


def test_no_events(spark):
    assert error_paths(_records(spark, [])).collect() == []
