"""Point and range lookups: the four lookups the relational store indexes for.

Each lookup filters with a literal, so the predicate is pushed into the Parquet
scan and, on a clustered layout, whole files are skipped by their statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _exact(df: DataFrame, column: str, value) -> DataFrame:
    if value is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(value)).distinct()


def user_by_name(users: DataFrame, name) -> DataFrame:
    """Users whose name equals ``name`` exactly (case, spaces and Unicode form matter)."""
    return _exact(users.select("user_id", "name", "email"), "name", name)


def user_by_email(users: DataFrame, email) -> DataFrame:
    """Users whose email equals ``email`` exactly, with no trimming or case folding."""
    return _exact(users.select("user_id", "name", "email"), "email", email)


def product_by_name(products: DataFrame, name) -> DataFrame:
    """Products whose product_name equals ``name`` exactly."""
    return _exact(products.select("product_id", "product_name", "product_price"),
                  "product_name", name)


def orders_between(orders: DataFrame, lo, hi) -> DataFrame:
    """Orders with a non-NULL order_date in the closed range [lo, hi], all columns."""
    cond = F.col("order_date").between(lo, hi)
    if "order_day" in orders.columns:
        # A DATE column lets Parquet statistics skip files; timestamp_ntz ones do not.
        cond = cond & F.col("order_day").between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi)))
    return (orders.where(cond)
            .select("order_id", "user_id", "product_id", "order_date").distinct())


def project_alias(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Select and rename columns ({source: alias}), or keep every column when none are given."""
    if not columns:
        return df.select("*")
    return df.select(*[F.col(c).alias(a) for c, a in columns.items()])


def filter_is_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def first_value(df: DataFrame, column: str, key: str, key_value):
    """The smallest non-NULL ``column`` of the rows with ``key`` = ``key_value`` (a scalar)."""
    row = (df.where(F.col(key) == F.lit(key_value))
           .agg(F.min(column).alias("v")).first())
    return None if row is None else row["v"]


USER_BY_NAME_SQL = """
SELECT DISTINCT user_id, name, email FROM shop_users
WHERE name = (SELECT min(name) FROM shop_users WHERE user_id = 1)
"""

USER_BY_EMAIL_SQL = """
SELECT DISTINCT user_id, name, email FROM shop_users
WHERE email = (SELECT min(email) FROM shop_users WHERE user_id = 1)
"""

PRODUCT_BY_NAME_SQL = """
SELECT DISTINCT product_id, product_name, product_price FROM shop_products
WHERE product_name = (SELECT min(product_name) FROM shop_products WHERE product_id = 1)
"""

ORDERS_BETWEEN_SQL = """
SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders
WHERE order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
"""
