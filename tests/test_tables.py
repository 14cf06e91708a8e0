"""Creating stores, checked inserts with generated keys, and small building blocks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderflow import schemas
from orderflow.plans import tables


def test_create_tables_makes_empty_typed_stores(spark, out_dir):
    paths = tables.create_tables(spark, out_dir)
    assert set(paths) == set(tables.RELATIONAL + tables.COLLECTIONS)
    for name, path in paths.items():
        df = spark.read.parquet(path)
        assert df.count() == 0 and df.schema == schemas.TABLES[name]
    assert tables.create_tables(spark, out_dir) == paths


def test_append_rows_generates_keys_and_checks_the_whole_insert(spark, out_dir):
    paths = tables.create_tables(spark, out_dir)
    users_path, orders_path = paths["shop_users"], paths["shop_orders"]
    first = spark.createDataFrame([(5, "Ana", "a@x"), (None, "Bo", None), (None, "Cy", "c@x")],
                                  "user_id bigint, name string, email string")
    added = {r.name: r.user_id for r in tables.append_rows(first, users_path, "shop_users").collect()}
    assert added == {"Ana": 5, "Bo": 6, "Cy": 7}
    clash = spark.createDataFrame([(None, "Ana")], "user_id bigint, name string")
    with pytest.raises(tables.ConstraintViolation) as err:
        tables.append_rows(clash, users_path, "shop_users")
    assert err.value.violations["reused_name"] == 1
    assert spark.read.parquet(users_path).count() == 3
    users = spark.read.parquet(users_path)
    products = spark.createDataFrame([(1, "P", Decimal("1.00"))], schemas.SHOP_PRODUCTS)
    t = dt.datetime(2024, 1, 1)
    bad = spark.createDataFrame([(1, 5, 1, t), (2, 99, 1, t)], schemas.SHOP_ORDERS)
    with pytest.raises(tables.ConstraintViolation) as err:
        tables.append_rows(bad, orders_path, "shop_orders",
                           {"shop_users": users, "shop_products": products})
    assert err.value.violations["missing_user_id"] == 1
    assert spark.read.parquet(orders_path).count() == 0
    good = spark.createDataFrame([(1, 5, 1, t), (2, None, 1, None)], schemas.SHOP_ORDERS)
    tables.append_rows(good, orders_path, "shop_orders",
                       {"shop_users": users, "shop_products": products})
    assert spark.read.parquet(orders_path).count() == 2
