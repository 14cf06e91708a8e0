"""Runs and collapsed texts against a search over all starts and periods."""

from __future__ import annotations

import random

import numpy as np

from orderflow.llm.periodic_runs import collapse_runs, find_runs


def _smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if all(words[i] == words[i - q] for i in range(q, len(words))))


def _expected_runs(words):
    """Every maximal stretch of each period that is long enough, if that is its smallest period."""
    runs = []
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(6, 4 * q) and _smallest_period(words[start:i]) == q:
                runs.append((start, i - start, q))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _made_up_texts():
    rng = random.Random(12)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 300, list("ab" * 4), list("ab" * 3), list("abc" * 4), list("abc" * 4)[:-1]]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(1, 7)):
            part = rng.choices("abc" if rng.random() < 0.7 else "abcdefghijklm", k=rng.randrange(1, 25))
            times = rng.choice([1, 1, 2, 3, 4, 5, 9])
            words += (part * times)[:len(part) * times - rng.randrange(len(part))]
        texts.append(words)
    # A run within a longer run's period.
    inner = ["x"] * 7 + list("pq" * 5) + ["y"]
    return texts + [inner * 6, ["z"] + inner * 5 + inner[:9]]


def test_runs_match_brute_force():
    for words in _made_up_texts():
        numbers = np.array([ord(w) for w in words], np.uint64)
        assert find_runs(numbers) == _expected_runs(words), words


def test_long_periods_in_a_long_text():
    rng = random.Random(3)
    plain = [rng.randrange(10**6) for _ in range(30000)]
    unit = plain[:3001]
    words = np.array(plain + unit * 5 + unit[:17] + plain, np.uint64)
    assert find_runs(words) == [(30000, 5 * 3001 + 17, 3001)]


def test_collapsed_texts(spark):
    rows = [(i, " \t".join(words) + ("\n" if i % 2 else ""), "x", "y") for i, words in enumerate(_made_up_texts())]
    rows += [(1000, None, "x", "y"), (None, "A a A a A a A a é", "x", "y"), (7, rows[7][1], "x", "y"), (1001, " \n ", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string").repartition(3)
    got = sorted((r["doc_id"] or -1, [tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect())
    expected = []
    for doc, text, *_ in rows:
        words = (text or "").split()
        runs = _expected_runs(words)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc or -1, runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)
    assert collapse_runs(docs.limit(0)).count() == 0
