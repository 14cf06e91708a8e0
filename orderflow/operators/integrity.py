"""Key and reference checks for the relational store.

Parquet tables cannot declare primary keys, unique columns or foreign keys, so
these jobs find the rows that break them. Every check is an aggregation with a
map-side partial step (exact copies collapse before the shuffle) or a join
against de-duplicated keys, so a heavily repeated key never lands whole on one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values held by two or more rows, plus one NULL row if any key is NULL.

    row_count counts every row (exact copies too); distinct_rows the distinct ones.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = (per_row.groupBy(key)
               .agg(F.sum("_copies").cast("bigint").alias("row_count"),
                    F.count(F.lit(1)).alias("distinct_rows")))
    return (per_key.where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("bigint").alias("key_value"), "row_count", "distinct_rows"))


def primary_key_violations(users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    return (key_violations(users, "shop_users", "user_id")
            .unionByName(key_violations(products, "shop_products", "product_id"))
            .unionByName(key_violations(orders, "shop_orders", "order_id")))


def unique_value_violations(df: DataFrame, table_name: str, key: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` carried by two or more distinct keys (exact text)."""
    return (df.where(F.col(column).isNotNull()).select(key, column).distinct()
            .groupBy(column).agg(F.count(F.lit(1)).alias("n_keys"))
            .where(F.col("n_keys") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.col(column).alias("value"), "n_keys"))


def unique_violations(users: DataFrame, products: DataFrame) -> DataFrame:
    return (unique_value_violations(users, "shop_users", "user_id", "name")
            .unionByName(unique_value_violations(products, "shop_products", "product_id",
                                                 "product_name")))


def flag_missing_parent(child: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add ``flag``: the child's non-NULL ``key`` has no parent row (NULL is never missing)."""
    keys = parent.where(F.col(key).isNotNull()).select(key).distinct() \
        .withColumn("_parent_found", F.lit(True))
    return (child.join(keys, key, "left")
            .withColumn(flag, F.col(key).isNotNull() & F.col("_parent_found").isNull())
            .drop("_parent_found"))


def flag_order_references(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct order rows with missing_user and missing_product flags."""
    o = orders.select("order_id", "user_id", "product_id", "order_date").distinct()
    o = flag_missing_parent(o, users, "user_id", "missing_user")
    o = flag_missing_parent(o, products, "product_id", "missing_product")
    return o.select("order_id", "user_id", "product_id", "order_date",
                    "missing_user", "missing_product")


def orphan_orders(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders whose non-NULL user or product reference matches nothing."""
    return (flag_order_references(orders, users, products)
            .where(F.col("missing_user") | F.col("missing_product")))


def _repeated_rows(df: DataFrame) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg((F.coalesce(F.sum("_copies"), F.lit(0)) - F.count(F.lit(1)))
                       .cast("bigint").alias("repeated_rows"))


def integrity_summary(users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Seven rows: violations and repeated rows per declared constraint."""

    def count_rows(df: DataFrame, check: str, table: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "violations")

    flagged = flag_order_references(orders, users, products)
    checks = reduce(DataFrame.unionByName, [
        count_rows(key_violations(users, "shop_users", "user_id"), "primary_key", "shop_users"),
        count_rows(key_violations(products, "shop_products", "product_id"), "primary_key",
                   "shop_products"),
        count_rows(key_violations(orders, "shop_orders", "order_id"), "primary_key", "shop_orders"),
        count_rows(unique_value_violations(users, "shop_users", "user_id", "name"),
                   "unique_name", "shop_users"),
        count_rows(unique_value_violations(products, "shop_products", "product_id",
                                           "product_name"), "unique_name", "shop_products"),
        count_rows(flagged.where("missing_user"), "foreign_key_user", "shop_orders"),
        count_rows(flagged.where("missing_product"), "foreign_key_product", "shop_orders"),
    ])
    repeated = reduce(DataFrame.unionByName, [
        _repeated_rows(users).withColumn("table_name", F.lit("shop_users")),
        _repeated_rows(products).withColumn("table_name", F.lit("shop_products")),
        _repeated_rows(orders).withColumn("table_name", F.lit("shop_orders")),
    ])
    return (checks.join(repeated, "table_name")
            .select("check_name", "table_name", "violations", "repeated_rows"))


def batch_violations(batch: DataFrame, users: DataFrame, products: DataFrame) -> dict[str, int]:
    """Counts of the rules one checked insert of ``batch`` would break (one small job).

    null_key: rows with a NULL order_id; repeated_key: rows whose order_id occurs
    in more than one batch row (exact copies included); missing_user and
    missing_product: rows whose non-NULL reference has no parent.
    """
    per_key = batch.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    keys = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_key"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                   F.lit(0)).alias("repeated_key")).first()
    flagged = flag_missing_parent(batch, users, "user_id", "missing_user")
    flagged = flag_missing_parent(flagged, products, "product_id", "missing_product")
    refs = flagged.agg(F.count_if("missing_user").alias("missing_user"),
                       F.count_if("missing_product").alias("missing_product")).first()
    return {"null_key": int(keys["null_key"]), "repeated_key": int(keys["repeated_key"]),
            "missing_user": int(refs["missing_user"]), "missing_product": int(refs["missing_product"])}


def quarantine_labels(batch: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct batch rows with ``accepted`` and ``reason`` (NULL when accepted)."""
    flagged = flag_order_references(batch, users, products)
    reason = (F.when(F.col("missing_user") & F.col("missing_product"), F.lit("missing_user_and_product"))
              .when(F.col("missing_user"), F.lit("missing_user"))
              .when(F.col("missing_product"), F.lit("missing_product")))
    return (flagged.withColumn("reason", reason)
            .withColumn("accepted", F.col("reason").isNull())
            .select("order_id", "user_id", "product_id", "order_date", "accepted", "reason"))


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'shop_users' AS table_name, user_id AS key_value, COUNT(*) AS row_count,
       COUNT(DISTINCT (user_id, name, email)) AS distinct_rows
FROM shop_users GROUP BY user_id HAVING user_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_products', product_id, COUNT(*), COUNT(DISTINCT (product_id, product_name, product_price))
FROM shop_products GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'shop_orders', order_id, COUNT(*), COUNT(DISTINCT (order_id, user_id, product_id, order_date))
FROM shop_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
"""

UNIQUE_VIOLATIONS_SQL = """
SELECT 'shop_users' AS table_name, 'name' AS column_name, name AS value,
       COUNT(DISTINCT user_id) AS n_keys
FROM shop_users WHERE name IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT user_id) >= 2
UNION ALL
SELECT 'shop_products', 'product_name', product_name, COUNT(DISTINCT product_id)
FROM shop_products WHERE product_name IS NOT NULL GROUP BY product_name
HAVING COUNT(DISTINCT product_id) >= 2
"""

ORPHAN_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
f AS (
  SELECT o.*,
         o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) AS missing_user,
         o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) AS missing_product
  FROM o)
SELECT * FROM f WHERE missing_user OR missing_product
"""

APPEND_ORDERS_QUARANTINE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
f AS (
  SELECT o.*,
         o.user_id IS NOT NULL AND o.user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL) AS mu,
         o.product_id IS NOT NULL AND o.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) AS mp
  FROM o)
SELECT order_id, user_id, product_id, order_date, NOT (mu OR mp) AS accepted,
       CASE WHEN mu AND mp THEN 'missing_user_and_product' WHEN mu THEN 'missing_user'
            WHEN mp THEN 'missing_product' END AS reason
FROM f
"""

INTEGRITY_SUMMARY_SQL = """
WITH pk AS (""" + PRIMARY_KEY_VIOLATIONS_SQL + """),
uq AS (""" + UNIQUE_VIOLATIONS_SQL + """),
o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
rep AS (
  SELECT 'shop_users' AS t, (SELECT COUNT(*) FROM shop_users) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_users)) AS r
  UNION ALL SELECT 'shop_products', (SELECT COUNT(*) FROM shop_products) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_products))
  UNION ALL SELECT 'shop_orders', (SELECT COUNT(*) FROM shop_orders) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM shop_orders))),
checks AS (
  SELECT 'primary_key' AS check_name, 'shop_users' AS table_name, (SELECT COUNT(*) FROM pk WHERE table_name = 'shop_users') AS violations
  UNION ALL SELECT 'primary_key', 'shop_products', (SELECT COUNT(*) FROM pk WHERE table_name = 'shop_products')
  UNION ALL SELECT 'primary_key', 'shop_orders', (SELECT COUNT(*) FROM pk WHERE table_name = 'shop_orders')
  UNION ALL SELECT 'unique_name', 'shop_users', (SELECT COUNT(*) FROM uq WHERE table_name = 'shop_users')
  UNION ALL SELECT 'unique_name', 'shop_products', (SELECT COUNT(*) FROM uq WHERE table_name = 'shop_products')
  UNION ALL SELECT 'foreign_key_user', 'shop_orders',
    (SELECT COUNT(*) FROM o WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM shop_users WHERE user_id IS NOT NULL))
  UNION ALL SELECT 'foreign_key_product', 'shop_orders',
    (SELECT COUNT(*) FROM o WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)))
SELECT c.check_name, c.table_name, c.violations, rep.r AS repeated_rows
FROM checks c JOIN rep ON c.table_name = rep.t
"""
