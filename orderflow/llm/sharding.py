"""Shard assignment by jump consistent hashing.

The shard follows from the key and the number of shards alone, so no table of the ring is
kept, every run and every machine agrees, and going from n to n + 1 shards moves about one
row in n + 1, all of them to the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.llm.text_kernels import mix
from orderflow.session import written


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to shards - 1) of each 64-bit key."""
    state = mix(keys.astype(np.uint64))
    shard = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        inside = jump < shards
        moving = moving[inside]
        shard[moving] = jump[inside]
    return shard


def with_shards(rows: DataFrame, key: str, **counts: int) -> DataFrame:
    """``rows`` with one more column per entry of ``counts``: the shard among that many.

    The key is a whole number; hash other kinds first. A NULL key counts as 0. A column of
    the same name is replaced.
    """
    if min(counts.values()) < 1:
        raise ValueError("the number of shards must be positive")
    plain = rows.drop(*counts)
    schema = StructType([*plain.schema.fields, *(StructField(c, LongType()) for c in counts)])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            columns = [pa.array(jump_hash(keys, n)) for n in counts.values()]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, *counts])

    return plain.mapInArrow(assign, schema)


def with_slots(rows: DataFrame, shard: str = "shard") -> DataFrame:
    """``rows`` with ``slot``: 0, 1, 2, ... within each shard, without gaps.

    Rows are numbered inside the tasks that read them and shifted by what earlier tasks
    hold for the shard, so no task sees a whole shard. Pass slim rows: they are written once.
    """
    plain = rows.drop("slot").withColumn("_part", F.spark_partition_id())
    schema = StructType([*plain.schema.fields, StructField("_place", LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            shards = batch.column(shard).to_numpy(zero_copy_only=False)
            place = np.empty(len(shards), np.int64)
            for value in np.unique(shards):
                own = np.flatnonzero(shards == value)
                place[own] = seen.get(value, 0) + np.arange(len(own))
                seen[value] = seen.get(value, 0) + len(own)
            yield pa.record_batch([*batch.columns, pa.array(place)], [*batch.schema.names, "_place"])

    placed = written(plain.mapInArrow(number, schema), "placed")
    held = placed.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_held"))
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = held.select(shard, "_part", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_shift"))
    return (placed.join(shifts, [shard, "_part"])
            .select(*rows.drop("slot").columns, (F.col("_shift") + F.col("_place")).alias("slot")))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Where each document goes: one row per row of ``docs``, which needs doc_id and text.

    size is the text's UTF-8 bytes plus 16 for the record's head (NULL: 16), text_crc32 the
    text's checksum (NULL: that of an empty text), ``law`` says that the key decides, and
    grown_shard is the shard once there is one more.
    """
    slim = docs.select(F.col("doc_id").cast("long"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = with_slots(with_shards(slim, "doc_id", shard=shards, grown_shard=shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         F.col("shard").cast("int"), "slot", F.col("grown_shard").cast("int"))
