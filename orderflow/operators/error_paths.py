"""What users often do before an error: frequent sequences of steps in the paths to errors.

Users' events are ordered in slices as long as the gap that ends a path, so a user who sends a
large share of all events is spread over time. Inside a slice only an error ends a path; gaps
lie between slices, whose summaries have one row per user and slice.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.events import event_fields, valid_records
from orderflow.functions.text import message_pattern, normalize_level
from orderflow.session import written


def paths_to_errors(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per error that follows at least one step, with the steps before it in order.

    A path reaches back to the user's previous error, or to a gap of ``gap_minutes`` or more
    between two events. Its steps are message patterns; events without a message are no steps.
    Copies of a message count once, and events of the same time are ordered by their bytes.
    """
    gap = gap_minutes * 60_000_000
    is_error = F.coalesce(normalize_level(F.col("event_type")) == "ERROR", F.lit(False))
    events = written(valid_records(records).select("value", *event_fields())
                     .where("user_id IS NOT NULL AND event_time IS NOT NULL")
                     .select("user_id", "event_time", "value", is_error.alias("is_error"),
                             message_pattern(F.col("message")).alias("step"),
                             F.floor(F.unix_micros("event_time") / F.lit(gap)).alias("slice")), "steps")

    by_slice = Window.partitionBy("user_id").orderBy("slice")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    started = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_slice)) >= gap
    slices = (events.groupBy("user_id", "slice")
              .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                   F.count_if("is_error").alias("errors"))
              .withColumn("started", F.coalesce(started, F.lit(True)).cast("int"))
              .select("user_id", "slice", F.sum("started").over(by_slice).alias("session"),
                      F.coalesce(F.sum("errors").over(earlier), F.lit(0)).alias("errors_before"), "errors")
              .withColumn("errors_by_end", F.max(F.col("errors_before") + F.col("errors"))
                          .over(Window.partitionBy("user_id", "session"))))

    inside = Window.partitionBy("user_id", "slice").orderBy("event_time", "value")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    placed = (events.withColumn("place", F.row_number().over(inside))
              .withColumn("copy", F.coalesce(F.col("value") == F.lag("value").over(inside), F.lit(False)))
              .withColumn("errors_here", F.coalesce(F.sum(F.col("is_error").cast("int")).over(before), F.lit(0)))
              .where("NOT is_error AND NOT copy AND step IS NOT NULL").drop("value")
              .join(slices, ["user_id", "slice"])
              .withColumn("error", F.col("errors_before") + F.col("errors_here") + 1)
              # What follows a session's last error leads to none.
              .where("error <= errors_by_end"))
    ordered = F.array_sort(F.collect_list(F.struct("slice", "place", "step")))
    return (placed.groupBy("user_id", "error").agg(ordered.alias("steps"))
            .select("user_id", "error", F.col("steps.step").alias("steps")))


def frequent_sequences(paths: DataFrame, min_share: float = 0.01, min_paths: int = 2) -> DataFrame:
    """Every sequence of steps that at least ``min_share`` of all paths contain, and ``min_paths`` of them.

    A path contains a sequence if it has its steps in that order, with or without others between.
    """
    total = paths.count()
    if total < min_paths:
        return paths.sparkSession.createDataFrame([], "steps array<string>, n_paths bigint")
    # PrefixSpan rounds share * total up. Half a path less keeps rounding errors from raising the bound.
    bound = max(min_paths, -(-round(min_share * 1_000_000) * total // 1_000_000))
    miner = PrefixSpan(minSupport=(bound - 0.5) / total, maxPatternLength=2**31 - 1, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(
        paths.select(F.transform("steps", lambda step: F.array(step)).alias("sequence")))
    return found.select(F.flatten("sequence").alias("steps"), F.col("freq").alias("n_paths"))


def error_paths(records: DataFrame, min_share: float = 0.01, min_paths: int = 2, gap_minutes: int = 30) -> DataFrame:
    """The sequences of user actions that often lead up to an error, with the number of paths that have them."""
    return frequent_sequences(written(paths_to_errors(records, gap_minutes), "paths"), min_share, min_paths)
