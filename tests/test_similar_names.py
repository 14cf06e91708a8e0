"""Names one typing mistake apart, against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

from orderflow import schemas
from orderflow.operators.similar_names import similar_names


def _mistakes(name, alphabet):
    """Every text that one mistake makes of ``name``."""
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
            | {a + c + b[1:] for a, b in cuts if b for c in alphabet}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def test_same_as_all_pairs(spark):
    rng = random.Random(4)
    names = ["".join(rng.choices("añ𝒳b", k=rng.randint(1, 6))) for _ in range(250)]
    users = [(i, name, None) for i, name in enumerate(names)]
    counts = {n: names.count(n) for n in names}
    expected = set()
    for pair in itertools.combinations(counts, 2):
        a, b = sorted(pair, key=lambda n: (counts[n], n.encode()))
        if b in _mistakes(a, "añ𝒳b"):
            expected.add((a, b, counts[a], counts[b]))
    got = similar_names(spark.createDataFrame(users + users[:9], schemas.SHOP_USERS)).collect()
    assert len(got) == len(expected) > 100 and {tuple(r) for r in got} == expected


def test_spelling_that_makes_no_difference(spark):
    users = [(1, "José Ruiz", None), (2, " JOSÉ  ruiz", None), (3, "José Riuz", None), (4, "José Ruizzo", None),
             (5, None, None), (6, " ", None), (7, "", None), (8, "x" * 3000, None), (9, "x" * 2999, None)]
    got = similar_names(spark.createDataFrame(users, schemas.SHOP_USERS)).collect()
    assert sorted(map(tuple, got)) == [("josé riuz", "josé ruiz", 1, 2), ("x" * 2999, "x" * 3000, 1, 1)]
    assert similar_names(spark.createDataFrame([], schemas.SHOP_USERS)).collect() == []


def test_forms_are_not_broadcast(spark):
    users = spark.createDataFrame([(1, "José Ruiz", None), (2, "José Riuz", None)], schemas.SHOP_USERS)
    assert "Broadcast" not in similar_names(users)._jdf.queryExecution().executedPlan().toString()
