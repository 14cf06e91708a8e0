"""Erasing users who ask for it from every store.

Users, their documents and their logs go, and so does every topic record that names them in its
key or value. Orders stay without their user, so that sales add up as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import named_users
from orderflow.sources.catalog import path_exists, write_whole

# Stores whose rows of a user are removed, and the store that only forgets the user.
REMOVED = ("shop_users", "users_transformed", "app_logs")
KEPT = "shop_orders"
TOPIC = "event_messages"
REPORT = "table_name string, rows_before bigint, erased_rows bigint, changed_rows bigint, rows_after bigint"


class NotErasedError(RuntimeError):
    """Raised when a store still names a user who was to be erased."""


def _without(rows: DataFrame, column: str, requests: DataFrame) -> DataFrame:
    return rows.join(requests.select(F.col("user_id").alias(column)), column, "left_anti").select(rows.columns)


def _naming(name: str, rows: DataFrame, requests: DataFrame) -> int:
    """How many rows of a store name a user of ``requests``."""
    if name != TOPIC:
        return rows.select("user_id").join(requests, "user_id", "left_semi").count()
    named = named_users(rows).select(F.explode(F.array_distinct(F.array("key_user", "value_user"))).alias("user_id"))
    return named.join(requests, "user_id", "left_semi").count()


def _erased(name: str, rows: DataFrame, requests: DataFrame) -> DataFrame:
    if name in REMOVED:
        return _without(rows, "user_id", requests)
    if name == TOPIC:
        named = named_users(rows)
        return _without(_without(named, "key_user", requests), "value_user", requests).select(*rows.columns)
    marked = rows.join(requests.withColumn("_erase", F.lit(True)), "user_id", "left")
    user = F.when(F.col("_erase").isNull(), F.col("user_id")).alias("user_id")
    return marked.select(*(user if c == "user_id" else F.col(f"`{c}`") for c in rows.columns))


def erase_users(spark: SparkSession, stores: dict[str, DataFrame], requests: DataFrame, target: str) -> DataFrame:
    """Write every store without the users in ``requests`` (a user_id column); one row per store counts what changed.

    ``stores`` maps the names of the five stores to their rows as stored. The new tables are written
    to ``<target>/<table>.parquet``, each at once, and ``snapshots.switch_over`` puts them to use. A run
    that broke off is finished by calling it again with the same target, which keeps the tables that
    are already whole. ``NotErasedError`` if a table there still names one of the users. The
    tables that were replaced, and older snapshots, still name them: delete those after the switch.
    """
    requests = requests.select("user_id").where("user_id IS NOT NULL").distinct()
    report = []
    for name, rows in stores.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, path):
            write_whole(_erased(name, rows, requests), path)
        kept = spark.read.schema(rows.schema).parquet(path)
        left = _naming(name, kept, requests)
        if left:
            raise NotErasedError(f"{left} rows of {name} at {path} still name a user to erase")
        before, after = rows.count(), kept.count()
        changed = _naming(name, rows, requests) if name == KEPT else 0
        report.append((name, before, before - after, changed, after))
    return spark.createDataFrame(report, REPORT)
