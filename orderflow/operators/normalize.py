"""Normalizing the legacy flat order table into users, products and orders.

Rules:

* exact repeated flat rows count once;
* users are the distinct non-NULL customer names and products the distinct
  non-NULL product names, compared exactly (case, white space and Unicode form
  matter), numbered 1..N by the names' UTF-8 bytes;
* a product keeps its latest known price: the non-NULL price of its row with the
  greatest (order_date, order_id), a NULL date counting as earliest;
* a NULL name gives a NULL reference and the order is kept.

Per-name work is done with aggregates (``max_by``, ``count``), which combine
map-side, so a walk-in customer holding a large share of the rows costs no more
than any other. The price history, which needs row order, works on one-minute
slices of each product's timeline and links slices through small per-slice
summaries, so no product's whole history has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.keys import assign_dense_keys

FLAT_COLUMNS = ["order_id", "customer_name", "product_name", "product_price", "order_date"]


def distinct_flat(flat: DataFrame) -> DataFrame:
    return flat.select(*FLAT_COLUMNS).distinct()


def _recency(date_col: str = "order_date", id_col: str = "order_id"):
    """Ordering key where NULL dates are earliest, then by date, then by id."""
    return F.struct(F.col(date_col).isNotNull().alias("_dated"), F.col(date_col).alias("_d"),
                    F.col(id_col).alias("_id"))


def latest_prices(flat_rows: DataFrame) -> DataFrame:
    """(product_name, product_price): the latest non-NULL price of each non-NULL name."""
    named = flat_rows.where(F.col("product_name").isNotNull())
    return (named.groupBy("product_name")
            .agg(F.max_by("product_price",
                          F.when(F.col("product_price").isNotNull(), _recency()))
                 .alias("product_price")))


def flat_customers(flat: DataFrame) -> DataFrame:
    """Users dimension: one numbered row per distinct non-NULL customer name."""
    names = (flat.where(F.col("customer_name").isNotNull())
             .select(F.col("customer_name").alias("name")).distinct())
    return (assign_dense_keys(names, "name", "user_id")
            .select("user_id", "name", F.lit(None).cast("string").alias("email")))


def flat_products(flat: DataFrame) -> DataFrame:
    """Products dimension with the latest known price of each product name."""
    prices = latest_prices(distinct_flat(flat))
    return (assign_dense_keys(prices, "product_name", "product_id")
            .select("product_id", "product_name", "product_price"))


def normalized_orders(flat: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct order_id with keys looked up by exact names (NULL stays NULL)."""
    first = (flat.groupBy("order_id")
             .agg(F.min_by(F.struct("customer_name", "product_name", "order_date"),
                           F.struct(*FLAT_COLUMNS[1:])).alias("r"))
             .select("order_id", "r.customer_name", "r.product_name", "r.order_date"))
    c = customers.select(F.col("name").alias("customer_name"), "user_id")
    p = products.select("product_name", "product_id")
    return (first.join(c, "customer_name", "left").join(p, "product_name", "left")
            .select("order_id", "user_id", "product_id", "order_date"))


def price_conflicts(flat: DataFrame) -> DataFrame:
    """Product names sold at two or more distinct non-NULL prices, with the kept price."""
    rows = distinct_flat(flat).where(F.col("product_name").isNotNull())
    return (rows.groupBy("product_name")
            .agg(F.countDistinct("product_price").alias("n_prices"),
                 F.min("product_price").alias("min_price"),
                 F.max("product_price").alias("max_price"),
                 F.max_by("product_price",
                          F.when(F.col("product_price").isNotNull(), _recency()))
                 .alias("kept_price"),
                 F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_prices") >= 2))


def order_duplicates(flat: DataFrame) -> DataFrame:
    """Order ids held by more than one flat row, with copies and distinct versions."""
    per_row = flat.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("order_id")
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_versions"))
            .where(F.col("copies") > 1))


def new_names(names: DataFrame, existing: DataFrame, existing_col: str) -> DataFrame:
    """Distinct non-NULL ``names.name`` equal to no non-NULL existing value."""
    known = existing.where(F.col(existing_col).isNotNull()) \
        .select(F.col(existing_col).alias("name")).distinct()
    return names.where(F.col("name").isNotNull()).distinct().join(known, "name", "left_anti")


def max_key(df: DataFrame, key: str) -> int:
    """The largest key of a table, 0 when it is empty (one scalar)."""
    value = df.agg(F.max(key).alias("k")).first()["k"]
    return 0 if value is None else int(value)


def new_customers(flat: DataFrame, users: DataFrame) -> DataFrame:
    """Customer names the users table lacks, keyed after its largest user_id."""
    names = flat.select(F.col("customer_name").alias("name"))
    fresh = new_names(names, users, "name")
    start = max_key(users, "user_id") + 1
    return (assign_dense_keys(fresh, "name", "user_id", start=start)
            .select("user_id", "name", F.lit(None).cast("string").alias("email")))


def new_products(flat: DataFrame, products: DataFrame) -> DataFrame:
    """Product names the products table lacks, keyed after its largest product_id."""
    prices = latest_prices(distinct_flat(flat)).withColumnRenamed("product_name", "name")
    fresh = new_names(prices.select("name"), products, "product_name")
    start = max_key(products, "product_id") + 1
    keyed = assign_dense_keys(fresh, "name", "product_id", start=start)
    return (keyed.join(prices, "name")
            .select("product_id", F.col("name").alias("product_name"), "product_price"))


# Width of the timeline slices used by the price history.
HISTORY_SLICE = "minute"


def price_history(flat: DataFrame) -> DataFrame:
    """Successive price periods per product name (maximal runs of one price).

    Rows with a name, a price and a date are ordered by (order_date, order_id). Price changes
    inside a one-minute slice are found with ``lag``; whether a slice's first row changes the
    price follows from one summary row per slice, which also says how many periods began
    earlier. Every period then hands its start to the one before it as that one's end.
    """
    rows = (distinct_flat(flat)
            .where(F.col("product_name").isNotNull() & F.col("product_price").isNotNull()
                   & F.col("order_date").isNotNull())
            .select("product_name", "product_price", "order_date", "order_id")
            .withColumn("_slice", F.date_trunc(HISTORY_SLICE, "order_date")))
    order = ["order_date", "order_id", "product_price"]
    in_slice = Window.partitionBy("product_name", "_slice").orderBy(*order)
    changed = F.coalesce(F.lag("product_price").over(in_slice) != F.col("product_price"), F.lit(False))
    rows = (rows.withColumn("_changed", changed.cast("int"))
            .withColumn("_changes", F.sum("_changed").over(
                in_slice.rowsBetween(Window.unboundedPreceding, 0))))
    by_slice = Window.partitionBy("product_name").orderBy("_slice")
    slices = (rows.groupBy("product_name", "_slice")
              .agg(F.min_by("product_price", F.struct(*order)).alias("_first"),
                   F.max_by("product_price", F.struct(*order)).alias("_last"),
                   F.sum("_changed").alias("_inner"))
              .withColumn("_opens", F.coalesce(F.lag("_last").over(by_slice) != F.col("_first"),
                                               F.lit(True)).cast("int"))
              .withColumn("_begun", F.sum(F.col("_inner") + F.col("_opens")).over(
                  by_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_inner")))
    periods = (rows.join(slices.select("product_name", "_slice", "_begun"), ["product_name", "_slice"])
               .groupBy("product_name", (F.col("_begun") + F.col("_changes")).alias("_period"))
               .agg(F.first("product_price").alias("price"), F.min("order_date").alias("valid_from"),
                    F.count(F.lit(1)).alias("n_orders")))
    ends = F.explode(F.array(
        F.struct("_period", "price", "valid_from", "n_orders",
                 F.lit(None).cast("timestamp_ntz").alias("valid_to")),
        F.struct((F.col("_period") - 1).alias("_period"), F.lit(None).alias("price"),
                 F.lit(None).alias("valid_from"), F.lit(None).alias("n_orders"),
                 F.col("valid_from").alias("valid_to"))))
    return (periods.select("product_name", ends.alias("p")).groupBy("product_name", "p._period")
            .agg(*(F.max(f"p.{c}").alias(c) for c in ("price", "valid_from", "valid_to", "n_orders")))
            .where("n_orders IS NOT NULL")
            .select("product_name", "price", "valid_from", "valid_to", "n_orders"))


FLAT_CUSTOMERS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY encode(customer_name)) AS BIGINT) AS user_id,
       customer_name AS name, CAST(NULL AS VARCHAR) AS email
FROM (SELECT DISTINCT customer_name FROM flat_orders WHERE customer_name IS NOT NULL)
"""

_LATEST_PRICE = """
latest AS (
  SELECT product_name, arg_max(product_price, (order_date IS NOT NULL, order_date, order_id)) AS product_price
  FROM (SELECT DISTINCT * FROM flat_orders)
  WHERE product_name IS NOT NULL AND product_price IS NOT NULL GROUP BY product_name),
names AS (SELECT DISTINCT product_name FROM flat_orders WHERE product_name IS NOT NULL)
"""

FLAT_PRODUCTS_SQL = "WITH " + _LATEST_PRICE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY encode(n.product_name)) AS BIGINT) AS product_id,
       n.product_name, l.product_price
FROM names n LEFT JOIN latest l ON n.product_name = l.product_name
"""

FLAT_PRICE_CONFLICTS_SQL = "WITH " + _LATEST_PRICE + """,
g AS (SELECT product_name, COUNT(DISTINCT product_price) AS n_prices, MIN(product_price) AS min_price,
             MAX(product_price) AS max_price, COUNT(*) AS n_rows
      FROM (SELECT DISTINCT * FROM flat_orders) WHERE product_name IS NOT NULL GROUP BY product_name)
SELECT g.product_name, g.n_prices, g.min_price, g.max_price, l.product_price AS kept_price, g.n_rows
FROM g LEFT JOIN latest l ON g.product_name = l.product_name
WHERE g.n_prices >= 2
"""

NORMALIZE_FLAT_ORDERS_SQL = """
WITH c AS (""" + FLAT_CUSTOMERS_SQL + """),
p AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY encode(product_name)) AS BIGINT) AS product_id, product_name
      FROM (SELECT DISTINCT product_name FROM flat_orders WHERE product_name IS NOT NULL)),
o AS (SELECT DISTINCT order_id, customer_name, product_name, order_date FROM flat_orders)
SELECT o.order_id, c.user_id, p.product_id, o.order_date
FROM o LEFT JOIN c ON o.customer_name = c.name LEFT JOIN p ON o.product_name = p.product_name
"""

FLAT_ORDER_DUPLICATES_SQL = """
SELECT order_id, COUNT(*) AS copies,
       COUNT(DISTINCT (order_id, customer_name, product_name, product_price, order_date)) AS distinct_versions
FROM flat_orders GROUP BY order_id HAVING COUNT(*) > 1
"""

APPEND_NEW_CUSTOMERS_SQL = """
WITH fresh AS (
  SELECT DISTINCT customer_name AS name FROM flat_orders
  WHERE customer_name IS NOT NULL
    AND customer_name NOT IN (SELECT name FROM shop_users WHERE name IS NOT NULL))
SELECT CAST((SELECT COALESCE(MAX(user_id), 0) FROM shop_users)
            + ROW_NUMBER() OVER (ORDER BY encode(name)) AS BIGINT) AS user_id,
       name, CAST(NULL AS VARCHAR) AS email
FROM fresh
"""

APPEND_NEW_PRODUCTS_SQL = "WITH " + _LATEST_PRICE + """,
fresh AS (SELECT product_name FROM names
          WHERE product_name NOT IN (SELECT product_name FROM shop_products WHERE product_name IS NOT NULL))
SELECT CAST((SELECT COALESCE(MAX(product_id), 0) FROM shop_products)
            + ROW_NUMBER() OVER (ORDER BY encode(f.product_name)) AS BIGINT) AS product_id,
       f.product_name, l.product_price
FROM fresh f LEFT JOIN latest l ON f.product_name = l.product_name
"""

FLAT_PRICE_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM flat_orders
  WHERE product_name IS NOT NULL AND product_price IS NOT NULL AND order_date IS NOT NULL),
s AS (
  SELECT *, CASE WHEN LAG(product_price) OVER w IS DISTINCT FROM product_price THEN 1 ELSE 0 END AS st
  FROM r WINDOW w AS (PARTITION BY product_name ORDER BY order_date, order_id, product_price)),
g AS (
  SELECT *, SUM(st) OVER (PARTITION BY product_name ORDER BY order_date, order_id, product_price
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period FROM s),
p AS (
  SELECT product_name, period, arg_min(product_price, (order_date, order_id)) AS price,
         MIN(order_date) AS valid_from, COUNT(*) AS n_orders
  FROM g GROUP BY product_name, period)
SELECT a.product_name, a.price, a.valid_from, b.valid_from AS valid_to, a.n_orders
FROM p a LEFT JOIN p b ON a.product_name = b.product_name AND b.period = a.period + 1
"""
