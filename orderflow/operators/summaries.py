"""Stored hourly summaries of user activity that answer any range of hours without the events.

An hour's summary is its number of events and two mergeable sketches: a HyperLogLog sketch of its
users and a KLL sketch of its delivery delays. Merging sketches gives the sketch of all their events,
so a user active in many hours counts once, and the error does not grow with the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.events import event_fields, valid_records
from orderflow.functions.timeutil import seconds_between, utc_date, utc_hour_start

# A relative standard error of 0.8% for users, and of 0.3% of all ranks for delays.
USER_SKETCH_BITS = 14
DELAY_SKETCH_SIZE = 1000


def hourly_summaries(records: DataFrame) -> DataFrame:
    """(hour, n_events, users, delays) of the valid events with a user and a time, by UTC hour of event time."""
    events = (valid_records(records).select(*event_fields(), F.col("timestamp").alias("broker_time"))
              .where("user_id IS NOT NULL AND event_time IS NOT NULL"))
    return (events.groupBy(utc_hour_start(F.col("event_time")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
                 F.kll_sketch_agg_double(seconds_between(F.col("broker_time"), F.col("event_time")),
                                         DELAY_SKETCH_SIZE).alias("delays")))


def add_summaries(records: DataFrame, store_dir: str, load: str) -> None:
    """Add the summaries of new records to a store under the name of their load.

    Earlier records are not read again. An hour that several loads touch has a summary from each. A
    load that is already there is refused, so a retry cannot count its events twice.
    """
    hourly_summaries(records).coalesce(1).write.mode("errorifexists").parquet(f"{store_dir}/load={load}")


def read_summaries(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.parquet(store_dir).select("hour", "n_events", "users", "delays")


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per group; with no keys, one for all."""
    return summaries.groupBy(*keys).agg(F.sum("n_events").alias("n_events"), F.hll_union_agg("users").alias("users"),
                                        F.kll_merge_agg_double("delays").alias("delays"))


def rolling_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per UTC date with events: active users and delay quantiles of that date and the ``days`` - 1 before it."""
    daily = merge_summaries(summaries.withColumn("day", utc_date(F.col("hour"))), "day")
    covers = F.explode(F.expr(f"transform(sequence(0, {days - 1}), d -> date_add(day, d))")).alias("event_date")
    merged = merge_summaries(daily.select(covers, "n_events", "users", "delays"), "event_date")
    quantile = lambda q: F.kll_sketch_get_quantile_double("delays", F.lit(q))
    return (merged.join(daily.select(F.col("day").alias("event_date")), "event_date", "left_semi")
            .select("event_date", "n_events", F.hll_sketch_estimate("users").cast("double").alias("est_users"),
                    quantile(0.5).alias("p50"), quantile(0.95).alias("p95")))
