"""Removed bytes against a search for every 50-byte string in every smaller document."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from orderflow.llm import repeated_passages as passages


def _expected(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            s = data[i:i + 50]
            first[s] = min(first.get(s, doc), doc)
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i:i + 50]] < doc:
                gone[i:i + 50] = True
        spans = sum(1 for i in range(len(data)) if gone[i] and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[doc] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def _check(spark, rows, parts):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, anchors string")
    got = {r["doc_id"]: tuple(r)[1:] for r in passages.repeated_bytes(docs.repartition(parts)).collect()}
    assert got == _expected(rows)


def _made_up_documents():
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("ab é\0\n", k=n)) if rng.random() < 0.5 else " ".join(
        rng.choices(["sun", "moon", "étoile", "the", "of"], k=n // 4))
    shared = [text(n) for n in (49, 50, 51, 80, 400)]
    texts = ["", None, "a" * 300, "a" * 49, "a" * 50, "a" * 51, "ab" * 200, "x" * 49 + "é"]
    for _ in range(120):
        texts.append("".join(rng.choice([text(rng.randrange(120)), rng.choice(shared), rng.choice(shared)[5:70]])
                             for _ in range(rng.randrange(1, 6))))
    texts += [texts[20], texts[20], texts[30] + "!"]
    return list(zip(rng.sample(range(-500, 5000), len(texts)), texts))


def test_removed_bytes_match_brute_force(spark):
    rows = _made_up_documents()
    _check(spark, rows, 1)
    _check(spark, rows, 7)


def test_runs_of_nul_bytes_repeat_as_well(spark):
    rows = [(1, "first " + "\0" * 80), (2, "\0" * 80 + " second"), (3, "third\0" + "\0" * 55)]
    _check(spark, rows, 1)
    _check(spark, rows, 3)


def test_an_anchor_may_run_over_many_shards(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        _check(spark, _made_up_documents(), 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_repeated_and_missing_ids_and_no_documents(spark):
    long = "".join(map(str, range(60)))
    rows = [(1, long), (1, long), (None, long), (None, "y" + long)]
    got = passages.repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 9, r["n_removed"]) for r in got) == [(1, 0), (1, 0), (9, 110), (9, 110)]
    assert passages.repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
