"""Alerting on event volume: hours whose count per event type departs from recent hours.

Each event type's hourly series (from ``event_activity``, the same counts the
live stream's hourly sink emits) is completed with zero-count hours for up to
``history_hours`` after each hour that has events, so a type that falls silent is
noticed. Then every hour is compared with the ``history_hours`` hours before it. The expectation is their median and the spread their
interquartile range scaled to a standard deviation, so one earlier spike does
not hide the next anomaly. The spread is at least the square root of the
expectation (a Poisson count's standard deviation) and at least one event. An
hour is a 'spike' or a 'drop' when it lies ``threshold`` spreads above or below
the expectation with at least ``min_history`` hours of history.

The windows run over per-type hourly rows, a fixed multiple of the hours that
have events, so one event with an absurd time adds a few rows and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.operators.events import event_activity

_HOUR = 3_600_000_000
SCORE_COLUMNS = ["window_start", "window_end", "event_type", "n_events", "expected", "spread",
                 "score", "status"]


def complete_hours(counts: DataFrame, history_hours: int, until: int | None = None) -> DataFrame:
    """``counts`` with zero-count rows for the quiet hours after each hour that has events.

    Quiet hours end at ``until`` (microseconds since 1970), by default with the latest hour of ``counts``.
    """
    hours = counts.select("window_start", "event_type", "n_events")
    if until is None:
        until = (counts.agg(F.max(F.unix_micros("window_start"))).first()[0] or 0) + _HOUR
    after = F.explode(F.transform(F.sequence(F.lit(1), F.lit(history_hours)),
                                  lambda h: F.timestamp_micros(F.unix_micros("window_start") + h * _HOUR)))
    quiet = (hours.select(after.alias("window_start"), "event_type", F.lit(0).cast("long").alias("n_events"))
             .where(F.unix_micros("window_start") < F.lit(until)))
    return (hours.unionByName(quiet).groupBy("window_start", "event_type")
            .agg(F.sum("n_events").alias("n_events")))


def score_hours(counts: DataFrame, history_hours: int = 24, min_history: int = 12,
                threshold: float = 4.0, until: int | None = None) -> DataFrame:
    """Every (hour, type) with its expected count, spread, score and status (NULL if normal)."""
    series = complete_hours(counts, history_hours, until)
    past = (Window.partitionBy("event_type").orderBy(F.floor(F.unix_micros("window_start") / F.lit(_HOUR)))
            .rangeBetween(-history_hours, -1))
    n = F.col("n_events").cast("double")
    quartiles = F.percentile_approx(n, [0.25, 0.5, 0.75], 10_000).over(past)
    scored = (series
              .withColumn("_q", quartiles)
              .withColumn("_seen", F.count(F.lit(1)).over(past))
              .withColumn("expected", F.col("_q")[1])
              .withColumn("spread", F.greatest((F.col("_q")[2] - F.col("_q")[0]) / F.lit(1.349),
                                               F.sqrt(F.col("expected")), F.lit(1.0)))
              .withColumn("score", (n - F.col("expected")) / F.col("spread")))
    status = (F.when(F.col("_seen") < min_history, F.lit(None))
              .when(F.col("score") >= threshold, F.lit("spike"))
              .when(F.col("score") <= -threshold, F.lit("drop")))
    return scored.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "event_type", F.col("n_events").cast("bigint").alias("n_events"), "expected", "spread",
        "score", status.cast("string").alias("status"))


def volume_anomalies(records: DataFrame, history_hours: int = 24, min_history: int = 12,
                     threshold: float = 4.0) -> DataFrame:
    """The flagged hours of every event type's hourly volume over the topic's valid events.

    The hour in which the broker appended the last record is still running; quiet hours are
    judged up to the one before it.
    """
    last = records.agg(F.max(F.unix_micros("timestamp"))).first()[0] or 0
    return (score_hours(event_activity(records), history_hours, min_history, threshold, last - last % _HOUR)
            .where(F.col("status").isNotNull()))
