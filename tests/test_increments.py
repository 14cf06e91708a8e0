"""Snapshots of changes: what they store, and that they restore a full copy."""

from __future__ import annotations

from collections import Counter

import pytest

from orderflow.plans import increments, snapshots

SCHEMA = "id long, name string, at timestamp_ntz"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_a_chain_restores_every_state(spark, out_dir):
    states = [[(i, f"n{i % 50}", None) for i in range(300)] + [(7, None, None)] * 4]
    states.append(states[0][10:] + [(7, None, None), (1000, "new", None), (1000, "new", None)])
    states.append(states[1])
    states.append([r for r in states[2] if r != (7, None, None)] + [(7, None, None)] * 2 + [(0, "n0", None)])
    tables = [spark.createDataFrame(s, SCHEMA) for s in states]
    snapshots.take_snapshot(spark, {"t": tables[0]}, out_dir, "s0", "g")
    for i in (1, 2, 3):
        row = increments.take_increment(spark, {"t": tables[i]}, out_dir, f"s{i}", "g", f"s{i - 1}").first()
        added = sum((Counter(states[i]) - Counter(states[i - 1])).values())
        removed = sum((Counter(states[i - 1]) - Counter(states[i])).values())
        assert (row["row_count"], row["added_rows"], row["removed_rows"], row["copied_rows"]) == (len(states[i]), added, removed, added)
        assert increments.verify_increment(spark, out_dir, f"s{i}", "g").first()["restored"]
    for i, state in enumerate(states):
        assert _rows(increments.read_state(spark, out_dir, f"s{i}", "g", "t")) == Counter(state)


def test_refusals(spark, out_dir):
    table = spark.createDataFrame([(1, "a", None)], SCHEMA)
    with pytest.raises(FileNotFoundError):
        increments.take_increment(spark, {"t": table}, out_dir, "b", "g", "a")
    snapshots.take_snapshot(spark, {"t": table}, out_dir, "a", "g")
    with pytest.raises(snapshots.SnapshotExistsError):
        increments.take_increment(spark, {"t": table}, out_dir, "a", "g", "a")
    with pytest.raises(snapshots.SnapshotNotVerifiedError):
        increments.take_increment(spark, {"t": table.drop("at")}, out_dir, "b", "g", "a")
    increments.take_increment(spark, {"t": table.limit(0)}, out_dir, "b", "g", "a")
    assert increments.read_state(spark, out_dir, "b", "g", "t").count() == 0
