"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few fixed-width columns; a broadcast of this many takes some tens of megabytes.
BROADCAST_ROWS = 1_000_000


def checked_broadcast(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``BROADCAST_ROWS`` rows, else as it is.

    Pass a written table of fixed-width columns: counting it reads file footers only.
    """
    return F.broadcast(small) if small.count() <= BROADCAST_ROWS else small


def join_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is among ``ids``, without a shuffle of ``rows`` while ids are few."""
    return rows.join(checked_broadcast(ids), key, "left_semi")
