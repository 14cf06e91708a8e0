"""Time expressions that give the same answer whatever the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC of an instant (TIMESTAMP)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its whole UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    """later - earlier in seconds, to the microsecond, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column) -> Column:
    """An instant as exact Unix seconds, DECIMAL(20,6)."""
    return (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")


def stamp_time(df, column: str = "timestamp", at: Column | None = None, epoch: bool = False):
    """Add ``column``: the time ``at`` (default: the query's current time), as an instant
    or, with ``epoch``, as Unix seconds with microseconds (DECIMAL(20,6)).

    ``current_timestamp()`` is fixed for one query or one micro-batch, so every
    row of a batch gets the same stamp.
    """
    ts = F.current_timestamp() if at is None else at
    return df.withColumn(column, epoch_seconds(ts) if epoch else ts)


def as_utc(value) -> dt.datetime:
    """A parameter (datetime or ISO text) as an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def run_label(run_time) -> str:
    """A run time formatted as the sortable 14-digit UTC label yyyyMMddHHmmss."""
    return as_utc(run_time).strftime("%Y%m%d%H%M%S")


def utc_literal(value) -> Column:
    """A TIMESTAMP literal for a UTC parameter."""
    return F.timestamp_micros(F.lit(int(as_utc(value).timestamp() * 1_000_000)))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time, no zone)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")
