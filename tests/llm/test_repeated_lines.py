"""Dropped lines against plain sets of lines, and the perfect hash against its definition."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from orderflow.llm import repeated_lines
from orderflow.llm.perfect_hash import PerfectHash

SPACE = " \t\n\r\x0b\x0c"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _expected(rows, least_chars=10, least_documents=2):
    held, holders = Counter(), defaultdict(set)
    for doc, text, *_ in rows:
        for key in {_key(line) for line in (text or "").split("\n")}:
            held[key] += 1
            holders[key].add(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = _key(line)
            named = holders[key] - {None}
            repeated = len(key) >= least_chars and held[key] >= least_documents and named
            if not repeated or doc == min(named):
                kept.append(line)
        out.append((str(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def _made_up_documents():
    rng = random.Random(13)
    lines = ["", "short", "ninechars", "ten chars!", "TEN CHARS!", "  ten chars!\r", "éééééééééé", "ÉÉÉÉÉÉÉÉÉÉ", "ééééééééé",
             "All rights reserved.", "all rights reserved.\t", "\x1call rights reserved.", "home | about | contact"]
    lines += [f"line number {i} of a longer list" for i in range(60)]
    rows = [(doc, "\n".join(rng.choices(lines, k=rng.randrange(12))), "x", 1) for doc in rng.sample(range(-90, 900), 200)]
    return rows + [(1000, None, "x", 1), (None, "only without an id\nten chars!", "x", 1), (None, "only without an id", "x", 1),
                   rows[3], rows[4], (rows[5][0], "a second text of one document\n" + rows[5][1], "x", 1)]


def _kept(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, first int").repartition(3)
    return sorted((str(r["doc_id"]), r["n_lines"], r["n_dropped"], r["kept"])
                  for r in repeated_lines.drop_repeated_lines(docs, **settings).collect())


def test_same_as_plain_sets(spark):
    rows = _made_up_documents()
    assert _kept(spark, rows) == _expected(rows)
    assert _kept(spark, rows, least_chars=5, least_documents=8) == _expected(rows, 5, 8)


def test_same_when_rare_lines_are_asked_for_in_their_shards(spark, monkeypatch):
    rows = _made_up_documents()
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", 100)
    for resident in (0, 8):
        monkeypatch.setattr(repeated_lines, "RESIDENT_LINES", resident)
        assert _kept(spark, rows) == _expected(rows)


def test_no_documents(spark):
    assert _kept(spark, []) == []


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 64, 5000):
        keys = rng.integers(0, 2**63, (n, 2)).astype(np.uint64)
        keys[::3, 1] = 7  # half of a key may repeat
        numbers, order = PerfectHash.build(keys)
        assert (numbers.find(keys[order]) == np.arange(n)).all()
        assert numbers.find(rng.integers(0, 2**63, (100, 2)).astype(np.uint64)).max() < max(n, 1)
        if n == 5000:
            assert 64 * len(numbers.bits) < 4.5 * n
