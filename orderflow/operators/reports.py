"""Order reports over the relational store (users, products, orders).

Conventions shared by every report:

* exact repeated rows of a table count once;
* an order is one unit of one product, priced at the product's current price;
* joins are inner unless stated: an order with a NULL or unknown user or
  product reference drops out;
* customers are grouped by their name exactly as stored, so users sharing a
  name merge and every unnamed user falls into one NULL group;
* "largest first" orders puts NULL totals first, then names ascending with NULL last.

Scale notes: totals are pre-aggregated per user before the join to users, so the
users join sees one row per user instead of one per order; joins carry no
broadcast hint, and adaptive execution broadcasts a side only once its measured
size is small and splits hot keys (a heavy customer) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def _orders(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "user_id", "product_id", "order_date").distinct()


def _by_total_desc(total: str, name: str) -> list:
    return [F.col(total).desc_nulls_first(), F.col(name).asc_nulls_last()]


def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct order with its customer's name; orders with a NULL or unknown user drop out."""
    u = users.select("user_id", F.col("name").alias("customer_name")).distinct()
    return _orders(orders).join(u, "user_id")


def order_details(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Each order with its customer's name and email and its product's name and price."""
    u = users.select("user_id", F.col("name").alias("customer_name"), "email").distinct()
    p = products.select("product_id", "product_name", "product_price").distinct()
    return (_orders(orders)
            .join(u, "user_id")
            .join(p, "product_id")
            .select("order_id", "user_id", "customer_name", "email", "product_id",
                    "product_name", "product_price", "order_date"))


def orders_in_range(orders: DataFrame, users: DataFrame, products: DataFrame,
                    lo, hi) -> DataFrame:
    """Report 1: orders dated in [lo, hi] with customer and product names, oldest first.

    An order whose user or product id matches several parent rows appears once
    per match; names break the remaining ties so the order is fully defined.
    """
    o = _orders(orders).where(F.col("order_date").between(lo, hi))
    u = users.select("user_id", F.col("name").alias("customer_name")).distinct()
    p = products.select("product_id", "product_name").distinct()
    return (o.join(u, "user_id").join(p, "product_id")
            .select("order_id", "customer_name", "product_name", "order_date")
            .orderBy("order_date", "order_id", F.col("customer_name").asc_nulls_last(),
                     F.col("product_name").asc_nulls_last()))


def spend_per_user(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per user_id: number of priced-product orders and the sum of their current prices."""
    p = products.select("product_id", "product_price").distinct()
    return (orders.join(p, "product_id")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("product_price").alias("spent")))


def _by_customer_name(per_user: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select("user_id", F.col("name").alias("customer_name")).distinct()
    return (per_user.join(u, "user_id")
            .groupBy("customer_name")
            .agg(F.sum("n_orders").cast("bigint").alias("n_orders"),
                 F.sum("spent").cast(MONEY).alias("total_sales")))


def customer_totals(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Unordered (customer_name, n_orders, total_sales) over all orders."""
    return _by_customer_name(spend_per_user(_orders(orders), products), users)


def sales_by_customer(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Report 2: total sales per customer name, largest first."""
    return (customer_totals(orders, users, products)
            .select("customer_name", "total_sales")
            .orderBy(*_by_total_desc("total_sales", "customer_name")))


def top_customers(orders: DataFrame, users: DataFrame, products: DataFrame,
                  k: int = 3) -> DataFrame:
    """Report 3: the k biggest spenders; ties never add rows (a top-k sort, no full sort)."""
    return (customer_totals(orders, users, products)
            .select("customer_name", F.col("total_sales").alias("total_spent"))
            .orderBy(*_by_total_desc("total_spent", "customer_name"))
            .limit(k))


def sales_by_customer_in_range(orders: DataFrame, users: DataFrame, products: DataFrame,
                               lo, hi) -> DataFrame:
    """Report 2 over the orders dated in [lo, hi], with the number of orders."""
    o = _orders(orders).where(F.col("order_date").between(lo, hi))
    return (_by_customer_name(spend_per_user(o, products), users)
            .select("customer_name", "n_orders", "total_sales")
            .orderBy(*_by_total_desc("total_sales", "customer_name")))


def customers_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Report 5: users no order refers to (orders with any product count)."""
    ordered = orders.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return (users.select("user_id", F.col("name").alias("customer_name")).distinct()
            .join(ordered, "user_id", "left_anti"))


def users_left_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Every user with each of their orders, or with one empty order when they have none.

    Written as an inner join plus the users without orders rather than a left
    join, so that a customer with a huge share of the orders can be split across
    tasks instead of being buffered on one.
    """
    u = users.select("user_id", "name", "email").distinct()
    o = _orders(orders).select("user_id", "order_id", "product_id", "order_date")
    matched = u.join(o, "user_id")
    ordered = o.select("user_id").distinct()
    unmatched = (u.join(ordered, "user_id", "left_anti")
                 .withColumn("order_id", F.lit(None).cast("bigint"))
                 .withColumn("product_id", F.lit(None).cast("bigint"))
                 .withColumn("order_date", F.lit(None).cast("timestamp_ntz")))
    cols = ["user_id", "name", "email", "order_id", "product_id", "order_date"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def sales_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and sales per product at current prices, largest sales first."""
    units = (_orders(orders).where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("units")))
    p = products.select("product_id", "product_name", "product_price").distinct()
    return (p.join(units, "product_id")
            .select("product_id", "product_name", "units",
                    (F.col("units").cast("decimal(20,0)") * F.col("product_price"))
                    .cast(MONEY).alias("total_sales"))
            .orderBy(F.col("total_sales").desc_nulls_first(), F.col("product_id")))


def monthly_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, distinct users and sales per calendar month of order_date."""
    p = products.select("product_id", "product_price").distinct()
    return (_orders(orders).where(F.col("order_date").isNotNull())
            .join(p, "product_id")
            .groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.sum("product_price").cast(MONEY).alias("total_sales"))
            .orderBy("month"))


# Accuracy of percentile_approx: rank error about 1 / 10000 of the population.
QUANTILE_ACCURACY = 10_000


def spend_quantiles(totals: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of the non-NULL ``total_sales`` values, with their count."""
    vals = totals.where(F.col("total_sales").isNotNull()) \
        .select(F.col("total_sales").cast("double").alias("v"))
    agg = vals.agg(F.percentile_approx("v", list(qs), QUANTILE_ACCURACY).alias("_q"),
                   F.count(F.lit(1)).alias("n_customers"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_q").alias("spend"))
    return (agg.select(F.explode(rows).alias("r"), "n_customers")
            .select(F.col("r.q").alias("q"), F.col("r.spend").alias("spend"), "n_customers"))


# Reference SQL (DuckDB, tables registered as views under their names).

_DISTINCT = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
     u AS (SELECT DISTINCT user_id, name FROM shop_users),
     p AS (SELECT DISTINCT product_id, product_price FROM shop_products)
"""

SALES_BY_CUSTOMER_SQL = _DISTINCT + """
SELECT u.name AS customer_name, CAST(SUM(p.product_price) AS DECIMAL(28,2)) AS total_sales
FROM o JOIN u ON o.user_id = u.user_id JOIN p ON o.product_id = p.product_id
GROUP BY u.name
ORDER BY total_sales DESC NULLS FIRST, customer_name ASC NULLS LAST
"""

TOP_CUSTOMERS_SQL = _DISTINCT + """
SELECT u.name AS customer_name, CAST(SUM(p.product_price) AS DECIMAL(28,2)) AS total_spent
FROM o JOIN u ON o.user_id = u.user_id JOIN p ON o.product_id = p.product_id
GROUP BY u.name
ORDER BY total_spent DESC NULLS FIRST, customer_name ASC NULLS LAST
LIMIT 3
"""

SALES_BY_CUSTOMER_IN_RANGE_SQL = _DISTINCT + """
SELECT u.name AS customer_name, COUNT(*) AS n_orders,
       CAST(SUM(p.product_price) AS DECIMAL(28,2)) AS total_sales
FROM o JOIN u ON o.user_id = u.user_id JOIN p ON o.product_id = p.product_id
WHERE o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
GROUP BY u.name
ORDER BY total_sales DESC NULLS FIRST, customer_name ASC NULLS LAST
"""

ORDERS_IN_RANGE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
     u AS (SELECT DISTINCT user_id, name FROM shop_users),
     p AS (SELECT DISTINCT product_id, product_name FROM shop_products)
SELECT o.order_id, u.name AS customer_name, p.product_name, o.order_date
FROM o JOIN u ON o.user_id = u.user_id JOIN p ON o.product_id = p.product_id
WHERE o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
ORDER BY o.order_date, o.order_id, customer_name ASC NULLS LAST, p.product_name ASC NULLS LAST
"""

ORDER_DETAILS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
     u AS (SELECT DISTINCT user_id, name, email FROM shop_users),
     p AS (SELECT DISTINCT product_id, product_name, product_price FROM shop_products)
SELECT o.order_id, o.user_id, u.name AS customer_name, u.email, o.product_id,
       p.product_name, p.product_price, o.order_date
FROM o JOIN u ON o.user_id = u.user_id JOIN p ON o.product_id = p.product_id
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT DISTINCT u.user_id, u.name AS customer_name
FROM shop_users u
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = u.user_id)
"""

USERS_LEFT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
     u AS (SELECT DISTINCT user_id, name, email FROM shop_users)
SELECT u.user_id, u.name, u.email, o.order_id, o.product_id, o.order_date
FROM u LEFT JOIN o ON u.user_id = o.user_id
"""

SALES_BY_PRODUCT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
     p AS (SELECT DISTINCT product_id, product_name, product_price FROM shop_products),
     n AS (SELECT product_id, COUNT(*) AS units FROM o WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, n.units,
       CAST(n.units * p.product_price AS DECIMAL(28,2)) AS total_sales
FROM p JOIN n ON p.product_id = n.product_id
ORDER BY total_sales DESC NULLS FIRST, p.product_id
"""

MONTHLY_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
     p AS (SELECT DISTINCT product_id, product_price FROM shop_products)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month, COUNT(*) AS n_orders,
       COUNT(DISTINCT o.user_id) AS n_users,
       CAST(SUM(p.product_price) AS DECIMAL(28,2)) AS total_sales
FROM o JOIN p ON o.product_id = p.product_id
WHERE o.order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
