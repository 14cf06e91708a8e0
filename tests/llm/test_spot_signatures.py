"""Edited texts and neighbours against plain Python; likeness against exact Jaccard similarity."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from orderflow.llm import spot_signatures as spots


def test_edits_follow_the_next_document(spark):
    rng = random.Random(1)
    words = ["the", "of", "la", "Häuser,", "cat", "dog\n", "sun", "moon", "😀", "y"]
    ids = rng.sample(range(-10**6, 10**9), 5200) + list(range(10))
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(9)))) for i in ids]
    rows[3] = (rows[3][0], None)
    got = {r["doc_id"]: r for r in spots.fingerprint_documents(
        spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")).collect()}
    ordered = sorted(((i, t or "") for i, t in rows), reverse=True)
    prints = {}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, got[i]["fingerprint"]) == got[i]["fingerprint"]
        assert 0 <= got[i]["near_next"] <= 1 and 0 <= got[i]["near_edited"] <= 1


def test_likeness_is_close_to_jaccard(spark):
    rng = random.Random(2)
    def text(keep):
        return " ".join(f"the {a} {b}" for a, b in keep)
    pairs = [(f"a{i}", f"b{i}") for i in range(900)]
    rows = []
    for share in (0, 30, 450, 900):
        rows.append((share / (1800 - share) if share else 0.0, text(pairs),
                     text(pairs[:share] + [(f"c{i}", "d") for i in range(900 - share)])))
    rows.append((1 / 3, text(pairs[:10]), text(pairs[5:15])))
    rows += [(1.0, "", None), (0.0, "", "the cat"), (1.0, "the The\ncat  sat", "of the cat, sat!")]
    df = spark.createDataFrame(rows, "exact double, a string, b string")
    for r in df.select("exact", spots.likeness(spots.sketch(F.col("a")), spots.sketch(F.col("b"))).alias("n")).collect():
        assert r["n"] == pytest.approx(r["exact"], abs=0.15)


def test_likeness_is_exact_for_long_texts(spark):
    text = lambda numbers: " ".join(f"the a{i} b{i}" for i in numbers)
    rows = [(1 - share / 2000, text(range(2000)), text(range(share, 2000))) for share in (1, 7, 1000, 1960)]
    df = spark.createDataFrame(rows, "exact double, a string, b string")
    for r in df.select("exact", spots.likeness(spots.sketch(F.col("a")), spots.sketch(F.col("b"))).alias("n")).collect():
        assert r["n"] == pytest.approx(r["exact"], abs=1e-9)


def test_text_without_anchors_counts_to_its_end(spark):
    rng = random.Random(3)
    words = lambda n: [f"слово{rng.randrange(10**6)}" for _ in range(n)]
    start, one, two = words(10), words(300), words(300)
    edited = [*one[:200], "другое", *one[201:]]
    rows = [(" ".join(start + one), " ".join(start + other)) for other in (two, edited, words(5) + one)]
    rows.append(("x " * 100_000, "x " * 99_999))
    own, other = spots.sketch(F.col("a")), spots.sketch(F.col("b"))
    got = spark.createDataFrame(rows, "a string, b string").select(
        (spots.fingerprint(own) == spots.fingerprint(other)).alias("same"), spots.likeness(own, other).alias("n")).collect()
    assert not any(r["same"] for r in got[:3])
    assert got[0]["n"] < 0.1 and 0.85 < got[1]["n"] < 1 and 0.85 < got[2]["n"] < 1


def test_one_changed_phrase_changes_the_fingerprint(spark):
    text = lambda other: " ".join(f"the a{i} b{i}" if i != other else "the other phrase" for i in range(2000))
    rows = spark.createDataFrame([(text(i),) for i in (-1, *range(0, 2000, 100))], "a string")
    prints = [r[0] for r in rows.select(spots.fingerprint(spots.sketch(F.col("a")))).collect()]
    assert len(set(prints)) == len(prints) and {len(p) for p in prints} == {16000}


def test_single_repeated_and_no_documents(spark):
    schema = "doc_id long, text string"
    one = spots.fingerprint_documents(spark.createDataFrame([(5, "abcd")], schema)).first()
    assert one["edited_sha256"] == hashlib.sha256(b"abab").hexdigest() and one["near_next"] == 1
    rows = [(5, "ab"), (5, "ab"), (None, "xy"), (7, "mn")]
    got = spots.fingerprint_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(r["edited_sha256"] for r in got) == sorted(
        hashlib.sha256(t).hexdigest() for t in (b"ma", b"aa", b"ax", b"xm"))
    assert spots.fingerprint_documents(spark.createDataFrame([], schema)).count() == 0
