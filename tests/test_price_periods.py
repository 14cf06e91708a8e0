"""Prices valid at the time of an order, against a search through all periods."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from orderflow.operators.price_periods import orders_at_valid_price, price_periods

CHANGES = "product_id long, price decimal(18,2), valid_from timestamp_ntz"


def _tables(spark):
    rng = random.Random(2)
    day = lambda: dt.datetime(2021, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 900))
    changes = [(p, Decimal(rng.randrange(1, 900)), None if rng.random() < 0.2 else day()) for p in range(20) for _ in range(4)]
    changes += [(3, None, dt.datetime(2022, 1, 1)), (3, Decimal(7), dt.datetime(2022, 1, 1, 12))]
    # Product 1 has most of the orders; some orders lie exactly on a change.
    orders = [(i, i, rng.choice([1] * 30 + [*range(25), None]), rng.choice([day(), None, *(c[2] for c in changes[:9])]))
              for i in range(900)]
    orders += orders[:5]
    products = [(p, "x", Decimal(p) if p % 4 else None) for p in range(22)] + [(5, "x", Decimal(5))]
    return changes, orders, products


def _valued(spark, changes, orders, products):
    o = spark.createDataFrame(orders, "order_id long, user_id long, product_id long, order_date timestamp_ntz")
    p = spark.createDataFrame(products, "product_id long, product_name string, product_price decimal(18,2)")
    rows = orders_at_valid_price(o, p, price_periods(spark.createDataFrame(changes, CHANGES))).collect()
    return {r["order_id"]: tuple(r)[1:] for r in rows}, len(rows)


def test_same_as_a_search_through_all_changes(spark):
    changes, orders, products = _tables(spark)
    got, n = _valued(spark, changes, orders, products)
    assert n == len(got) == 900
    prices = {p: price for p, _, price in products}
    for order, _, product, date in orders:
        past = [(since or dt.datetime.min, price or Decimal(-1)) for p, price, since in changes
                if p == product and date and (since is None or since <= date)]
        valid = max(past)[1] if past else None
        assert got[order] == (product, date, None if valid == -1 else valid, prices.get(product)), order


def test_a_later_change_alters_no_earlier_order(spark):
    changes, orders, products = _tables(spark)
    later = max(o[3] for o in orders if o[3]) + dt.timedelta(seconds=1)
    assert _valued(spark, changes + [(1, Decimal(99999), later)], orders, products) == _valued(spark, changes, orders, products)


def test_no_orders(spark):
    changes, _, products = _tables(spark)
    assert _valued(spark, changes, [], products) == ({}, 0)
