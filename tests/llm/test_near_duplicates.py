"""Near-duplicate groups against all pairs compared by brute force."""

from __future__ import annotations

import random

from orderflow.llm.near_duplicates import near_duplicate_groups


def _brute_force(rows, n, percent):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    group = {d: d for d in sets}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = low
    return {d: (len(sets[d]), group[d], d == group[d]) for d in ids}


def _made_up_documents():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    boiler = rng.choices(words, k=60)
    texts = ["", None, "  \n", "one", "ONE ", "one two three", "one two  three", "x" * 5000]
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([8, 40, 150]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 2, 6])):  # a drifting chain of edits: ends may no longer be similar
            base = list(base)
            base[rng.randrange(len(base))] = "edit"
            texts.append(" ".join(base).upper())
        texts.append(" ".join(rng.choices(words, k=60) + boiler))
    return list(enumerate(texts, start=10))


def test_groups_match_brute_force(spark):
    rows = _made_up_documents()
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows],
                                 "doc_id long, text string, signature string, component_id string")
    for n, percent in ((4, 80), (5, 90)):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"])
               for r in near_duplicate_groups(docs, n, percent).collect()}
        assert got == _brute_force(rows, n, percent)


def test_empty_table_null_and_repeated_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "A b c d e f")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in got) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
