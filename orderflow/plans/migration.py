"""Moving the legacy flat orders into the relational tables.

A moves table keeps which legacy order became which order. It is written before the orders
themselves, so a migration that stopped half way is completed by the next run, and one that
was completed adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow import schemas
from orderflow.operators import normalize
from orderflow.operators.keys import assign_dense_keys
from orderflow.plans.tables import read_back
from orderflow.sources.catalog import path_exists

MOVES = "legacy_order_id bigint, order_id bigint, user_id bigint, product_id bigint, order_date timestamp_ntz"


def _smallest_key(rows: DataFrame, name: str, key: str) -> DataFrame:
    return rows.where(F.col(name).isNotNull()).groupBy(name).agg(F.min(key).alias(key))


def _moves(flat: DataFrame, moves_path: str) -> DataFrame:
    spark = flat.sparkSession
    if path_exists(spark, moves_path):
        return spark.read.schema(MOVES).parquet(moves_path)
    return spark.createDataFrame([], MOVES)


def migrate_flat_orders(flat: DataFrame, users_path: str, products_path: str, orders_path: str,
                        moves_path: str) -> DataFrame:
    """Append the flat table's new users, new products and orders; return all moves.

    Names are matched exactly, the smallest key wins where several rows share a name, and a
    NULL name gives a NULL reference. New orders are numbered after the largest order_id in
    order of their legacy id. Stored rows stay as they are. One writer is assumed.
    """
    spark = flat.sparkSession
    users = read_back(spark, users_path, "shop_users")
    normalize.new_customers(flat, users).write.mode("append").parquet(users_path)
    products = read_back(spark, products_path, "shop_products")
    normalize.new_products(flat, products).write.mode("append").parquet(products_path)

    users = _smallest_key(read_back(spark, users_path, "shop_users"), "name", "user_id")
    products = _smallest_key(read_back(spark, products_path, "shop_products"), "product_name", "product_id")
    moved = _moves(flat, moves_path)
    orders = read_back(spark, orders_path, "shop_orders")
    last = max(normalize.max_key(orders, "order_id"), normalize.max_key(moved, "order_id"))
    fresh = (normalize.normalized_orders(flat, users, products)
             .withColumnRenamed("order_id", "legacy_order_id")
             .join(moved.select("legacy_order_id"), "legacy_order_id", "left_anti"))
    numbered = assign_dense_keys(fresh, "legacy_order_id", "order_id", start=last + 1)
    numbered.select(*moved.columns).write.mode("append").parquet(moves_path)

    moved = _moves(flat, moves_path)
    (moved.join(orders.select("order_id"), "order_id", "left_anti").select(*schemas.SHOP_ORDERS.fieldNames())
     .write.mode("append").parquet(orders_path))
    return moved


MIGRATE_FLAT_ORDERS_SQL = """
WITH u AS (
  SELECT name, MIN(user_id) AS user_id FROM (
    SELECT user_id, name FROM shop_users UNION ALL SELECT user_id, name FROM (""" \
    + normalize.APPEND_NEW_CUSTOMERS_SQL + """)) WHERE name IS NOT NULL GROUP BY name),
p AS (
  SELECT product_name, MIN(product_id) AS product_id FROM (
    SELECT product_id, product_name FROM shop_products UNION ALL SELECT product_id, product_name FROM (""" \
    + normalize.APPEND_NEW_PRODUCTS_SQL + """)) WHERE product_name IS NOT NULL GROUP BY product_name),
f AS (SELECT DISTINCT order_id, customer_name, product_name, order_date FROM flat_orders)
SELECT f.order_id AS legacy_order_id,
       CAST((SELECT COALESCE(MAX(order_id), 0) FROM shop_orders)
            + ROW_NUMBER() OVER (ORDER BY f.order_id) AS BIGINT) AS order_id,
       u.user_id, p.product_id, f.order_date
FROM f LEFT JOIN u ON f.customer_name = u.name LEFT JOIN p ON f.product_name = p.product_name
"""
