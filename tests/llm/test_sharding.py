"""Shards, slots and growth of the jump hash."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np

from orderflow.llm.sharding import jump_hash, shard_documents


def test_growth_moves_rows_only_to_the_new_shard():
    keys = np.arange(-5000, 45000)
    for n in (1, 7, 40):
        old, new = jump_hash(keys, n), jump_hash(keys, n + 1)
        moved = old != new
        assert old.min() == 0 and old.max() == n - 1 and set(new[moved]) == {n}
        assert abs(moved.mean() * (n + 1) - 1) < 0.1
        assert np.bincount(old).min() > 0.85 * len(keys) / n


def test_sizes_checksums_and_gapless_slots(spark):
    rows = [(i, "é" * (i % 7), "other", 1) for i in range(500)]
    rows += [(None, "x", "other", 1), (3, None, "other", 1), (3, None, "other", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string, shard int").repartition(5)
    got = shard_documents(docs, 6).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == Counter(
        (d, 16 + len((t or "").encode()), zlib.crc32((t or "").encode())) for d, t, _, _ in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["law"] == "key" and r["grown_shard"] in (r["shard"], 6)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
