"""Key and reference checks, checked appends and the quarantine."""

from __future__ import annotations

import datetime as dt

from orderflow import schemas
from orderflow.operators import integrity
from orderflow.plans import tables as table_plans


def _parents(spark):
    users = spark.createDataFrame([(1, "A", None), (2, "B", None), (2, "B2", None)],
                                  schemas.SHOP_USERS)
    products = spark.createDataFrame([(10, "P", None)], schemas.SHOP_PRODUCTS)
    return users, products


def test_planted_violations_are_found(spark):
    users, products = _parents(spark)
    t = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame([
        (1, 1, 10, t), (1, 1, 10, t),      # exact copy: one key, two rows
        (2, 3, 10, t),                     # missing user
        (3, 1, 11, t),                     # missing product
        (4, None, None, None),             # NULL references are allowed
    ], schemas.SHOP_ORDERS)
    pk = {(r.table_name, r.key_value): (r.row_count, r.distinct_rows)
          for r in integrity.primary_key_violations(users, products, orders).collect()}
    assert pk == {("shop_users", 2): (2, 2), ("shop_orders", 1): (2, 1)}
    orphans = {r.order_id: (r.missing_user, r.missing_product)
               for r in integrity.orphan_orders(orders, users, products).collect()}
    assert orphans == {2: (True, False), 3: (False, True)}
    summary = {(r.check_name, r.table_name): (r.violations, r.repeated_rows)
               for r in integrity.integrity_summary(users, products, orders).collect()}
    assert len(summary) == 7
    assert summary[("primary_key", "shop_orders")] == (1, 1)
    assert summary[("foreign_key_user", "shop_orders")] == (1, 1)
    assert summary[("unique_name", "shop_users")] == (0, 0)


def test_checked_append_is_all_or_nothing(spark, out_dir):
    users, products = _parents(spark)
    t = dt.datetime(2024, 1, 1)
    target = f"{out_dir}/orders"
    table_plans.create_table(spark, target, "shop_orders")
    bad = spark.createDataFrame([(1, 1, 10, t), (2, 1, 10, t), (2, 1, 10, t)], schemas.SHOP_ORDERS)
    result, violations = table_plans.checked_append_orders(bad, target, users, products)
    assert result.count() == 0 and violations["repeated_key"] == 2
    good = spark.createDataFrame([(1, 1, 10, t), (2, None, None, None)], schemas.SHOP_ORDERS)
    result, violations = table_plans.checked_append_orders(good, target, users, products)
    assert result.count() == 2 and not any(violations.values())
    again, violations = table_plans.checked_append_orders(good, target, users, products)
    assert violations["existing_order_id"] == good.count() and again.count() == good.count()


def test_quarantine_keeps_every_distinct_row_once(spark, out_dir):
    users, products = _parents(spark)
    t = dt.datetime(2024, 1, 1)
    batch = spark.createDataFrame([(1, 1, 10, t), (1, 1, 10, t), (2, 7, 10, t), (3, 7, 70, t),
                                   (4, None, 70, t)], schemas.SHOP_ORDERS)
    out = table_plans.append_with_quarantine(batch, f"{out_dir}/o", f"{out_dir}/q", users, products)
    rows = {r.order_id: (r.accepted, r.reason) for r in out.collect()}
    assert rows == {1: (True, None), 2: (False, "missing_user"),
                    3: (False, "missing_user_and_product"), 4: (False, "missing_product")}
