"""Dependencies between columns against their definition."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from orderflow import jobs
from orderflow.operators.dependencies import DEPENDENCY_VIOLATIONS_SQL, breaking_rows, dependencies

from helpers import duck_rows


def _expected(rows, names):
    rows = set(rows)

    def broken(left, d):
        groups = defaultdict(Counter)
        for r in rows:
            groups[tuple(r[i] for i in left)][r[d]] += 1
        return sum(sum(c.values()) - max(c.values()) for c in groups.values())

    out = {}
    for size in range(1, len(names)):
        for left in combinations(range(len(names)), size):
            for d in set(range(len(names))) - set(left):
                n = broken(left, d)
                minimal = all(broken([c for c in left if c != gone], d) > n for gone in left)
                out[",".join(names[i] for i in left), names[d]] = (n, minimal)
    return out


def test_same_as_the_definition(spark):
    rng = random.Random(8)
    rows = [(i, i % 7, rng.choice([None, "a", "A", "b"]), (i % 7) // 2 if rng.random() < 0.9 else None) for i in range(80)]
    rows += rows[:6]
    table = spark.createDataFrame(rows, "id long, k long, t string, half long")
    got = {(r[0], r[1]): (r[2], r[3]) for r in dependencies(table).collect()}
    assert got == _expected(rows, table.columns) and len(got) == 28
    bad = breaking_rows(table, ["k"], "half")
    assert bad.count() == got["k", "half"][0] > 0
    assert _expected([tuple(r) for r in table.distinct().subtract(bad).collect()], table.columns)["k", "half"][0] == 0


def test_values_that_seldom_repeat_and_keys_of_two_columns(spark):
    rng = random.Random(5)
    # A fifth of the times are NULL or repeat; only a and b together tell every row.
    rows = [(rng.choice([None, 7]) if i % 5 == 0 else 100 + i, rng.choice([None, 1, 2]), i // 4, i % 4, rng.choice("ab"))
            for i in range(60)]
    table = spark.createDataFrame(rows + rows[:5], "time long, k long, a long, b long, t string")
    found = {(r[0], r[1]): (r[2], r[3]) for r in dependencies(table).collect()}
    assert found == _expected(rows, table.columns) and found["a,b", "time"] == (0, True)


def test_sets_that_hold_a_key_are_not_counted(spark, monkeypatch):
    table = spark.createDataFrame([(i, i % 3, i % 2) for i in range(12)], "id long, k long, h long")
    counted, group_by = [], type(table).groupBy
    monkeypatch.setattr(type(table), "groupBy", lambda self, *columns: counted.append(columns) or group_by(self, *columns))
    found = {(r[0], r[1]): r[2] for r in dependencies(table).collect()}
    assert found["id", "k"] == 0 and found["k", "id"] == 9 and found["k,h", "id"] == 6
    assert [c for c in counted if "id" in c] == [("id",)]


def test_no_rows(spark):
    rows = dependencies(spark.createDataFrame([], "a long, b long")).collect()
    assert [tuple(r) for r in rows] == [("b", "a", 0, False), ("a", "b", 0, False)]


def test_flat_orders_match_reference(spark, odd):
    _, expected = duck_rows(odd, DEPENDENCY_VIOLATIONS_SQL)
    got = {tuple(r)[:3] for r in jobs.flat_dependencies(spark, odd).collect()}
    assert got == {tuple(r) for r in expected} and len(got) == 75
