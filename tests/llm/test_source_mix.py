"""Quotas against a seat-by-seat count, targets against repeated resharing, and the mix itself."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderflow.llm import source_mix
from orderflow.llm.source_mix import apportion, mix_sources, source_targets


def test_apportionment_deals_seats_by_highest_quotient(spark):
    rng = random.Random(2)
    parties = [(g, f"p{i}", float(rng.choice([0, 1, 3, rng.randrange(1, 5000)])), seats)
               for g, n, seats in (("a", 5, 7), ("b", 40, 33), ("c", 3, 1000), ("d", 12, 0)) for i in range(n)]
    df = spark.createDataFrame(parties, "g string, party string, votes double, seats long")
    got = {(r["g"], r["party"]): r["quota"] for r in apportion(df, ["g"], "votes", "seats").collect()}
    for group in "abcd":
        own = [(p, v, s) for g, p, v, s in parties if g == group]
        quota = dict.fromkeys((p for p, _, _ in own), 0)
        for _ in range(own[0][2]):
            quota[max(own, key=lambda x: (x[1] / (2 * quota[x[0]] + 1), x[1], [-ord(c) for c in x[0]]))[0]] += 1
        assert sum(quota.values()) == sum(got[group, p] for p in quota)
        assert sorted(quota.values()) == sorted(got[group, p] for p in quota)


def _reshared(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(sizes)
    while open_:
        level = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * sizes[s]}
        for s in over or open_:
            target[s] = 2 * sizes[s] if over else level * weight[s]
            left -= target[s] if over else 0
        open_ = open_ - over if over else set()
    return target


def test_targets_match_repeated_resharing(spark):
    for sizes in ({"a": 100, "b": 900, "é": 50, None: 1000, "z": 0}, {"x": 10}, {"a": 5, "b": 5, "c": 5000}):
        df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: r["target"] for r in source_targets(df).collect()}
        assert got == pytest.approx(_reshared(sizes))


def test_taken_words_come_near_the_targets_and_repeat(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(["w"] * int(rng.expovariate(1 / 200))), rng.choice(["a", "a", "a", "b", "c", None]))
            for i in range(3000)] + [(None, None, "a"), (1, "w", "d"), (1, "w", "d"), (2, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    for size, aim in target.items():
        assert abs(taken[size] - aim) <= 1000, (size, aim, taken[size])


def test_small_sources_get_their_own_target(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_ROWS", 300)
    rng = random.Random(5)
    rows = [("large", 100) for _ in range(1000)] + [("tiny", 20) for _ in range(5)]
    rows += [(f"site{i}", rng.randrange(1, 60)) for i in range(60) for _ in range(rng.randrange(1, 20))]
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(rows)],
                                 "doc_id long, text string, source string")
    taken, target, longest = defaultdict(int), {}, defaultdict(int)
    for r in mix_sources(docs).collect():
        source = rows[r["doc_id"]][0]
        taken[source] += r["taken"]
        target[source] = r["target"]
        longest[source] = max(longest[source], r["size"])
    assert target["tiny"] == taken["tiny"] == 200
    for source in set(target) - {"large"}:
        assert abs(taken[source] - target[source]) <= longest[source] / 2 + 1e-6, source
    assert abs(taken["large"] - target["large"]) <= 4 * longest["large"] / 2


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
