"""Customer retention: how many customers of each starting month order again later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame) -> DataFrame:
    """One row per cohort month and number of months later with at least one active customer.

    A customer is a user_id; its cohort is the month of its earliest order. Orders without a
    user or a date are ignored, repeated rows change nothing. A customer's months are combined
    before the shuffle, so one with a large share of the orders weighs no more than any other.
    """
    month = F.trunc(F.col("order_date").cast("date"), "month")
    months = (orders.where("user_id IS NOT NULL AND order_date IS NOT NULL")
              .groupBy("user_id").agg(F.collect_set(month).alias("months")))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    later = ((F.year("month") - F.year("cohort_month")) * 12
             + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.groupBy("cohort_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # Every customer is active in its first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("n_customers", size)
            .select("cohort_month", "months_later", "n_customers", "n_active",
                    (F.col("n_active") / F.col("n_customers")).alias("retention")))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS m FROM shop_orders
           WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT user_id, MIN(m) AS cohort_month FROM o GROUP BY user_id),
n AS (SELECT cohort_month, COUNT(*) AS n_customers FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_later,
       any_value(n_customers) AS n_customers, COUNT(*) AS n_active,
       COUNT(*) / any_value(n_customers) AS retention
FROM o JOIN c USING (user_id) JOIN n USING (cohort_month) GROUP BY 1, 2
"""
