"""Mined negatives against a search over all pairs of rows."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from orderflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, slot int"


def _expected(rows, every=10):
    best = {}
    for i, label, vec, *_ in rows:
        if None in (i, label, vec) or any(x is None or not math.isfinite(x) for x in vec):
            continue
        key = (label, vec)
        best[i] = min(best.get(i, key), key)
    whole = {i: (label, [math.floor(256 * x) for x in vec]) for i, (label, vec) in best.items()}
    out = set()
    for a, (label, vec) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vec, v)), i, m == label) for i, (m, v) in whole.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and 80 * -p <= 100 * -s[0] <= 100 * -p]
            out |= {(a, positive, r, i, -p, -s) for r, (s, i, _) in enumerate(fits[:5], 1)}
    return out


def _mined(spark, rows, parts=3):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got))
    return set(got)


def _made_up_vectors():
    rng = random.Random(4)
    # Components of a quarter step give many equal scores.
    rows = [(i, rng.randrange(3), [rng.randrange(-2, 5) / 4 for _ in range(4)], "x", 1) for i in range(-60, 240)]
    rows += [(300 + i, i % 2, [1.0, 1.0, 0.5, 0.25], "x", 1) for i in range(80)]
    rows += [(400, 7, [0.5] * 4, "x", 1), (401, None, [0.5] * 4, "x", 1), (402, 1, None, "x", 1), (None, 1, [0.5] * 4, "x", 1),
             (403, 1, [0.5, None, 0.5, 0.5], "x", 1), (404, 1, [float("nan")] * 4, "x", 1), (405, 1, [float("inf")] * 4, "x", 1),
             (410, 1, [0.5, 0.5], "x", 1), (420, 1, [], "x", 1), (10, 0, [1.0] * 4, "x", 1), rows[5], rows[70], rows[70]]
    return rows


def test_same_as_all_pairs(spark):
    rows = _made_up_vectors()
    expected = _expected(rows)
    assert len(expected) > 300 and _mined(spark, rows) == expected


def test_same_over_many_blocks(spark, monkeypatch):
    rows = _made_up_vectors()
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 200)
    monkeypatch.setattr(hard_negatives, "SCORE_VALUES", 100)
    assert _mined(spark, rows, 5) == _expected(rows)


def test_without_anchors_or_rows(spark):
    assert not _mined(spark, [(1, 1, [1.0], "x", 1), (2, 1, [1.0], "x", 1)])
    assert not _mined(spark, [])
