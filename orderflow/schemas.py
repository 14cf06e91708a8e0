"""Declared schemas of the stores the jobs read and write.

Reading with a declared schema means a file with a drifted type fails loudly
instead of changing a result silently.
"""

from pyspark.sql import types as T

SHOP_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

SHOP_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DecimalType(18, 2)),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
])

FLAT_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.DecimalType(18, 2)),
    T.StructField("order_date", T.TimestampNTZType()),
])

USERS_TRANSFORMED = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("unique_code", T.StringType()),
])

APP_LOGS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Raw records of a topic, in the shape Spark's Kafka source produces them.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TABLES = {
    "shop_users": SHOP_USERS,
    "shop_products": SHOP_PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "flat_orders": FLAT_ORDERS,
    "users_transformed": USERS_TRANSFORMED,
    "app_logs": APP_LOGS,
    "event_messages": TOPIC_RECORDS,
}

# Primary keys of the relational tables.
PRIMARY_KEYS = {
    "shop_users": "user_id",
    "shop_products": "product_id",
    "shop_orders": "order_id",
}
