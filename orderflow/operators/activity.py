"""One activity profile per user: orders and spend, events sent, error logs.

Each measure is aggregated per user on its own (partial aggregation keeps a very
active user cheap), and the small per-user results are joined to the user list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.events import valid_events
from orderflow.operators.events import DECODED_EVENTS_SQL
from orderflow.operators.logs import error_logs
from orderflow.operators.reports import MONEY


def user_activity(users: DataFrame, orders: DataFrame, products: DataFrame,
                  records: DataFrame, logs: DataFrame) -> DataFrame:
    ids = users.select("user_id").distinct()
    o = orders.select("order_id", "user_id", "product_id", "order_date").distinct() \
        .where(F.col("user_id").isNotNull())
    prices = products.select("product_id", "product_price").distinct()
    n_orders = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_orders"))
    spent = (o.join(prices, "product_id").groupBy("user_id")
             .agg(F.sum("product_price").cast(MONEY).alias("total_spent")))
    ev = (valid_events(records).where(F.col("user_id").isNotNull())
          .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"),
                                  F.max("event_time").alias("last_event_time")))
    errs = (error_logs(logs).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_error_logs")))
    return (ids.join(n_orders, "user_id", "left").join(spent, "user_id", "left")
            .join(ev, "user_id", "left").join(errs, "user_id", "left")
            .select("user_id", F.coalesce("n_orders", F.lit(0)).alias("n_orders"), "total_spent",
                    F.coalesce("n_events", F.lit(0)).alias("n_events"),
                    F.coalesce("n_error_logs", F.lit(0)).alias("n_error_logs"),
                    "last_event_time"))


USER_ACTIVITY_SUMMARY_SQL = DECODED_EVENTS_SQL + """,
ids AS (SELECT DISTINCT user_id FROM shop_users),
o AS (SELECT DISTINCT order_id, user_id, product_id, order_date FROM shop_orders),
p AS (SELECT DISTINCT product_id, product_price FROM shop_products),
no AS (SELECT user_id, COUNT(*) AS n FROM o GROUP BY user_id),
sp AS (SELECT o.user_id, CAST(SUM(p.product_price) AS DECIMAL(28,2)) AS s FROM o JOIN p ON o.product_id = p.product_id GROUP BY o.user_id),
ne AS (SELECT user_id, COUNT(*) AS n, MAX(event_time) AS last_t FROM ev GROUP BY user_id),
nl AS (SELECT user_id, COUNT(*) AS n FROM app_logs
       WHERE upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) = 'ERROR' GROUP BY user_id)
SELECT ids.user_id, COALESCE(no.n, 0) AS n_orders, sp.s AS total_spent, COALESCE(ne.n, 0) AS n_events,
       COALESCE(nl.n, 0) AS n_error_logs, ne.last_t AS last_event_time
FROM ids LEFT JOIN no ON ids.user_id = no.user_id LEFT JOIN sp ON ids.user_id = sp.user_id
LEFT JOIN ne ON ids.user_id = ne.user_id LEFT JOIN nl ON ids.user_id = nl.user_id
"""
