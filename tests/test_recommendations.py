"""Product recommendations against exact fractions worked out in plain Python."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from helpers import assert_same_rows
from orderflow import jobs
from orderflow.operators.recommendations import PRODUCT_RECOMMENDATIONS_SQL, product_recommendations

ORDERS = "order_id long, user_id long, product_id long, order_date timestamp_ntz"


def _expected(orders, products, k):
    bought = {(u, p) for _, u, p, _ in orders if u is not None and p in products}
    buyers = {p: {u for u, q in bought if q == p} for p in {p for _, p in bought}}
    out = []
    for p, mine in buyers.items():
        found = sorted((-Fraction(len(mine & theirs), len(mine | theirs)), o, len(mine & theirs))
                       for o, theirs in buyers.items() if o != p and len(mine & theirs) >= 2)
        out += [(p, i, o, n, float(-s)) for i, (s, o, n) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("few", [0, 12, 100])
@pytest.mark.parametrize("block", [4, 500])
def test_same_as_exact_fractions(spark, block, few):
    rng = random.Random(3)
    orders = [(i, rng.choice([*range(25), None]), rng.choice([*range(40), None]), None) for i in range(500)]
    # User 99 bought everything, so with small blocks many blocks meet.
    orders += [(1000 + p, 99, p, None) for p in range(40)] + orders[:30]
    products = [(p, None, None) for p in [*range(35), 7, 50]]
    got = product_recommendations(
        spark.createDataFrame(orders, ORDERS),
        spark.createDataFrame(products, "product_id long, product_name string, product_price decimal(18,2)"), 6, block=block, few=few)
    assert sorted(map(tuple, got.collect())) == _expected(orders, {p for p, _, _ in products}, 6)


def test_no_orders(spark):
    products = spark.createDataFrame([(1,)], "product_id long")
    assert product_recommendations(spark.createDataFrame([], ORDERS), products).collect() == []


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_same_as_reference_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same_rows(jobs.product_recommendations(spark, tables), tables, PRODUCT_RECOMMENDATIONS_SQL)
