"""Dense surrogate keys: number rows 1..N (or K+1..K+N) in the order of a column.

A global ``row_number()`` runs in a single task, and ``monotonically_increasing_id``
leaves gaps. Instead the rows are range-partitioned on the ordering column, sorted
within each partition and checkpointed so that the sampled range boundaries stay
fixed. Each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits are exactly that position), and
each partition's starting offset comes from the per-partition row counts: one
number per partition, so the only data that reaches the driver is bounded by the
partition count, never by the row count.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import checkpoint_dir

_POSITION_BITS = 33


def assign_dense_keys(df: DataFrame, order_col: str, key_col: str, start: int = 1,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``key_col`` = start, start+1, ... following ascending ``order_col`` (no gaps).

    ``order_col`` should be unique (ties get distinct keys in an unspecified
    order). Strings sort by their UTF-8 bytes, as Spark compares them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    ranged = (df.repartitionByRange(num_partitions, F.col(order_col)) if num_partitions
              else df.repartitionByRange(F.col(order_col)))
    ranged = ranged.sortWithinPartitions(order_col).checkpoint(eager=True)
    with_pos = (ranged
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_pos", F.monotonically_increasing_id()
                            - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)))
    counts = {r["_part"]: r["n"] for r in
              with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_parts = ranged.rdd.getNumPartitions()
    sizes = [counts.get(i, 0) for i in range(n_parts)]
    offsets = [start + o for o in accumulate([0] + sizes[:-1])]
    offset_of = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                             F.col("_part") + 1)
    return (with_pos.withColumn(key_col, offset_of + F.col("_pos"))
            .drop("_part", "_pos"))
