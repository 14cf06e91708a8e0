"""Reports and lookups on a handful of rows that cover the NULL and tie rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderflow import schemas
from orderflow.functions.timeutil import ntz_literal
from orderflow.operators import lookups, reports

D = Decimal


@pytest.fixture()
def shop(spark):
    users = spark.createDataFrame([
        (1, "Ana", "a@x.com"),
        (2, None, "n@x.com"),        # unnamed user
        (3, "Bob", None),
        (4, "Ana", "a2@x.com"),      # shares a name with user 1
        (5, "Zed", "z@x.com"),       # never orders
        (5, "Zed", "z@x.com"),       # exact copy
    ], schemas.SHOP_USERS)
    products = spark.createDataFrame([
        (10, "P", D("10.00")),
        (11, "Q", None),             # unpriced
        (12, "R", D("5.50")),
        (10, "P", D("10.00")),       # exact copy
    ], schemas.SHOP_PRODUCTS)
    t = dt.datetime
    orders = spark.createDataFrame([
        (100, 1, 10, t(2024, 3, 1)),
        (101, 4, 12, t(2024, 12, 31)),          # at the upper bound: inside
        (102, 1, 10, t(2024, 12, 31, 18, 30)),  # later that day: outside
        (103, 2, 11, t(2024, 1, 1)),
        (104, None, 10, t(2024, 2, 1)),         # NULL user
        (105, 99, 10, t(2024, 2, 1)),           # unknown user
        (106, 3, None, t(2024, 2, 1)),          # NULL product
        (107, 3, 77, None),                     # unknown product, NULL date
        (100, 1, 10, t(2024, 3, 1)),            # exact copy
    ], schemas.SHOP_ORDERS)
    return orders, users, products


def test_sales_by_customer_puts_null_totals_first(shop):
    orders, users, products = shop
    rows = [tuple(r) for r in reports.sales_by_customer(orders, users, products).collect()]
    assert rows == [(None, None), ("Ana", D("25.50"))]


def test_top_customers_never_adds_rows_for_ties(shop):
    orders, users, products = shop
    rows = [tuple(r) for r in reports.top_customers(orders, users, products, k=1).collect()]
    assert rows == [(None, None)]


def test_orders_in_range_keeps_both_bounds_and_sorts(shop):
    orders, users, products = shop
    lo, hi = ntz_literal("2024-01-01 00:00:00"), ntz_literal("2024-12-31 00:00:00")
    rows = reports.orders_in_range(orders, users, products, lo, hi).collect()
    assert [r.order_id for r in rows] == [103, 100, 101]
    assert rows[0].customer_name is None


def test_customers_without_orders_counts_orders_with_bad_products(shop):
    orders, users, _ = shop
    rows = {tuple(r) for r in reports.customers_without_orders(users, orders).collect()}
    assert rows == {(5, "Zed")}


def test_users_left_orders_law(shop):
    orders, users, _ = shop
    left = reports.users_left_orders(users, orders)
    empty = {(r.user_id, r.name) for r in left.where("order_id IS NULL").collect()}
    without = {tuple(r) for r in reports.customers_without_orders(users, orders).collect()}
    assert empty == without
    assert left.where("user_id = 1").count() == 2


def test_sales_by_product_and_monthly_sales(shop):
    orders, _, products = shop
    rows = [tuple(r) for r in reports.sales_by_product(orders, products).collect()]
    assert rows == [(11, "Q", 1, None), (10, "P", 4, D("40.00")), (12, "R", 1, D("5.50"))]
    months = {r.month: (r.n_orders, r.n_users, r.total_sales)
              for r in reports.monthly_sales(orders, products).collect()}
    assert months[dt.date(2024, 2, 1)] == (2, 1, D("20.00"))
    assert months[dt.date(2024, 1, 1)] == (1, 1, None)


def test_lookups_are_exact(spark, shop):
    _, users, products = shop
    assert lookups.user_by_name(users, "Ana").count() == 2
    assert lookups.user_by_name(users, "ana").count() == 0
    assert lookups.user_by_name(users, None).count() == 0
    assert lookups.user_by_email(users, "z@x.com").count() == 1
    assert [r.product_id for r in lookups.product_by_name(products, "P").collect()] == [10]


def test_report_plans_stay_in_the_jvm_and_top_k_avoids_a_full_sort(shop):
    orders, users, products = shop
    top = reports.top_customers(orders, users, products)
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    for df in (top, reports.sales_by_customer(orders, users, products),
               reports.order_details(orders, users, products)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text
