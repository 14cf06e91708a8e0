"""Normalizing the flat order table and numbering new keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators import normalize
from orderflow.operators.keys import assign_dense_keys
from orderflow.sources.catalog import read_table

D = Decimal


def test_dense_keys_follow_utf8_order_whatever_the_partitioning(spark):
    names = ["b", "B", "a ", "á", "á", "Z", "ß", "😀", "a", "ab", "Ab"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    expected = {n: i + 1 for i, n in enumerate(sorted(names, key=lambda s: s.encode("utf-8")))}
    for parts in (1, 3, 7):
        got = {r.name: r.k for r in assign_dense_keys(df.repartition(parts), "name", "k",
                                                      num_partitions=parts).collect()}
        assert got == expected
    shifted = {r.name: r.k for r in assign_dense_keys(df, "name", "k", start=101).collect()}
    assert shifted == {n: k + 100 for n, k in expected.items()}


def test_latest_price_treats_null_dates_as_earliest(spark):
    t = dt.datetime
    flat = spark.createDataFrame([
        (1, "Ana", "P", D("1.00"), t(2020, 1, 1)),
        (2, "Ana", "P", D("2.00"), t(2020, 1, 1)),     # same date, larger id: latest
        (3, "Ana", "P", D("9.00"), None),              # undated: earliest
        (4, "Ana", "P", None, t(2021, 1, 1)),          # NULL price never counts
        (5, None, "Q", None, t(2021, 1, 1)),
        (5, None, "Q", None, t(2021, 1, 1)),
        (6, "Bo", None, D("3.00"), t(2021, 1, 1)),
    ], schemas.FLAT_ORDERS)
    prices = {r.product_name: (r.product_id, r.product_price)
              for r in normalize.flat_products(flat).collect()}
    assert prices == {"P": (1, D("2.00")), "Q": (2, None)}
    conflicts = [tuple(r) for r in normalize.price_conflicts(flat).collect()]
    assert conflicts == [("P", 3, D("1.00"), D("9.00"), D("2.00"), 4)]
    history = sorted((r.price, r.n_orders, r.valid_to is None)
                     for r in normalize.price_history(flat).collect())
    assert history == [(D("1.00"), 1, False), (D("2.00"), 1, True)]


def test_normalized_tables_join_back_to_the_flat_rows(spark, sf001):
    flat = read_table(spark, sf001, "flat_orders")
    customers = normalize.flat_customers(flat)
    products = normalize.flat_products(flat)
    orders = normalize.normalized_orders(flat, customers, products)
    rebuilt = (orders.join(customers, "user_id", "left").join(products, "product_id", "left")
               .select("order_id", F.col("name").alias("customer_name"), "product_name",
                       "order_date"))
    original = flat.select("order_id", "customer_name", "product_name", "order_date").distinct()
    assert rebuilt.count() == original.count()
    assert rebuilt.exceptAll(original).count() == 0
    assert original.exceptAll(rebuilt).count() == 0


def test_new_customers_continue_after_the_largest_key(spark):
    users = spark.createDataFrame([(5, "Ana", None), (40, None, None)], schemas.SHOP_USERS)
    flat = spark.createDataFrame([
        (1, "Ana", "P", None, None), (2, "ana", "P", None, None), (3, "Bo", "P", None, None),
        (4, None, "P", None, None), (5, "Bo", "P", None, None),
    ], schemas.FLAT_ORDERS)
    rows = [tuple(r) for r in normalize.new_customers(flat, users).orderBy("user_id").collect()]
    assert rows == [(41, "Bo", None), (42, "ana", None)]
