"""Connected components against known groups: long chains, stars, loops and empty tables."""

from __future__ import annotations

import random

from orderflow.operators.components import connected_components


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_shuffled_chain_is_one_component(spark):
    ids = list(range(1, 3001))
    random.Random(5).shuffle(ids)
    assert set(_components(spark, list(zip(ids, ids[1:]))).values()) == {1}


def test_descending_chain_is_one_component(spark):
    ids = [1, *range(3000, 1, -1)]
    got = _components(spark, list(zip(ids, ids[1:])))
    assert len(got) == 3000 and set(got.values()) == {1}


def test_star_loop_null_and_repeated_edges(spark):
    edges = [(9, k) for k in range(10, 40)] + [(9, 10), (3, 3), (None, 5), (5, None)]
    got = _components(spark, edges)
    assert got == {**{k: 9 for k in range(9, 40)}, 3: 3}


def test_no_edges(spark):
    assert _components(spark, []) == {}
