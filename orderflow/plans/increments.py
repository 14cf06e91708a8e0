"""Hourly snapshots that store only what changed since the one before.

A snapshot of this kind holds, per table, the rows that were added and the hashes of those that were
removed, and names the snapshot that it builds on; the first of a chain is a full one (see
``plans.snapshots``). To find changes, a table is summarised by a hash tree of two levels: rows fall
into buckets by their hash, a bucket has the sum of its rows' hashes, and the table the sum of its
buckets. Only buckets whose sums differ are compared row by row. The tree is stored with the changes,
so from the second snapshot of a chain on an unchanged table costs one scan of the table alone.

Rows match as a multiset on all columns, NULL equal to NULL.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.plans.snapshots import (EXACT_TIMES, SnapshotExistsError, SnapshotNotVerifiedError, checksum,
                                       completed_attempt, fingerprint, same_schema)
from orderflow.session import written

BUCKETS = 4096
_HASH = ["hash_a", "hash_b"]
_REMOVED = "hash_a bigint, hash_b bigint, copies bigint"
INCREMENT_SCHEMA = ("label string, table_name string, parent string, row_count bigint, checksum string, "
                    "added_rows bigint, removed_rows bigint, copied_rows bigint")


def _hashed(rows: DataFrame) -> DataFrame:
    """``rows`` with the two halves of a 128-bit hash over all columns."""
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in rows.columns]), EXACT_TIMES)
    return rows.withColumns({"hash_a": F.xxhash64(text), "hash_b": F.xxhash64(F.concat(text, F.lit("#")))})


def bucket_sums(hashed: DataFrame) -> DataFrame:
    """The hash tree's lower level: per bucket the number of rows and the sums of their hashes."""
    total = lambda half: F.sum(F.col(half).cast("decimal(38,0)")).alias(half)
    return (hashed.groupBy(F.pmod("hash_a", F.lit(BUCKETS)).cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n"), *map(total, _HASH)))


def changed_buckets(now: DataFrame, before: DataFrame) -> list[int]:
    """The buckets (``BUCKETS`` at most) in which two hash trees differ."""
    rows = now.unionByName(before).groupBy("bucket").agg(F.count(F.lit(1)).alias("sides"), *(
        (F.min(c) == F.max(c)).alias(c) for c in ("n", *_HASH)))
    return [r["bucket"] for r in rows.where("NOT (sides = 2 AND n AND hash_a AND hash_b)").select("bucket").collect()]


def _totals(tree: DataFrame) -> tuple[int, int, int]:
    row = tree.agg(*(F.coalesce(F.sum(F.col(c).cast("decimal(38,0)")), F.lit(0)) for c in ("n", *_HASH))).first()
    return tuple(int(v) for v in row)


def _manifest(spark: SparkSession, root: str, label: str, group: str) -> DataFrame | None:
    folder = completed_attempt(spark, root, label, f"{group}-changes")
    return None if folder is None else spark.read.schema(INCREMENT_SCHEMA).parquet(f"{folder}/_manifest")


def read_state(spark: SparkSession, root: str, label: str, group: str, name: str) -> DataFrame:
    """One table as a snapshot holds it, be it a full one or one of changes."""
    added, removed = [], []
    while True:
        full = completed_attempt(spark, root, label, group)
        if full:
            base = spark.read.parquet(f"{full}/{name}")
            break
        folder = completed_attempt(spark, root, label, f"{group}-changes")
        if folder is None:
            raise FileNotFoundError(f"no complete snapshot {label} of {group} in {root}")
        added.append(f"{folder}/{name}/added")
        removed.append(f"{folder}/{name}/removed")
        label = _manifest(spark, root, label, group).where(F.col("table_name") == name).first()["parent"]
    if not added:
        return base
    rows = reduce(DataFrame.unionByName, [base, *(spark.read.schema(base.schema).parquet(p) for p in added)])
    gone = spark.read.schema(_REMOVED).parquet(*removed).groupBy(*_HASH).agg(F.sum("copies").alias("_gone"))
    if gone.isEmpty():
        return rows
    marked = _hashed(rows).join(gone, _HASH, "left")
    # Rows of one hash are equal, so it does not matter which of them go.
    copy = F.row_number().over(Window.partitionBy(*_HASH).orderBy(F.lit(1)))
    partly = marked.where("_gone IS NOT NULL").withColumn("_copy", copy).where("_copy > _gone")
    return marked.where("_gone IS NULL").select(*rows.columns).unionByName(partly.select(*rows.columns))


def _tree(spark: SparkSession, root: str, label: str, group: str, name: str, rows: DataFrame) -> DataFrame:
    """The stored hash tree of a snapshot's table; that of a full snapshot is made from its ``rows``."""
    folder = completed_attempt(spark, root, label, f"{group}-changes")
    return spark.read.parquet(f"{folder}/{name}/tree") if folder else written(bucket_sums(_hashed(rows)), "tree")


def take_increment(spark: SparkSession, sources: dict[str, DataFrame], root: str, label: str, group: str,
                   parent: str) -> DataFrame:
    """Store what changed in every source since the snapshot ``parent``; return the manifest.

    The manifest is written last: without it an attempt is ignored, and a retry starts anew. Raises
    ``SnapshotExistsError`` if the label is in use, ``FileNotFoundError`` without a complete parent and
    ``SnapshotNotVerifiedError`` if a table has other columns than the parent's (take a full snapshot
    then) or would not be restored as it is now.
    """
    for kind in (group, f"{group}-changes"):
        if completed_attempt(spark, root, label, kind):
            raise SnapshotExistsError(f"snapshot {label} of {group} already exists in {root}")
    base = f"{root.rstrip('/')}/{label}/{group}-changes/{uuid.uuid4().hex}"
    report = []
    for name, table in sources.items():
        before = read_state(spark, root, parent, group, name)
        if not same_schema(table, before):
            raise SnapshotNotVerifiedError(f"{name} has other columns than in snapshot {parent}")
        now, then = _hashed(table), _hashed(before)
        bucket_sums(now).coalesce(1).write.parquet(f"{base}/{name}/tree")
        tree, old_tree = spark.read.parquet(f"{base}/{name}/tree"), _tree(spark, root, parent, group, name, before)
        changed = changed_buckets(tree, old_tree)
        within = F.pmod("hash_a", F.lit(BUCKETS)).isin(changed) if changed else F.lit(False)
        counts = (now.where(within).select(*_HASH, F.lit(1).alias("n"))
                  .unionByName(then.where(within).select(*_HASH, F.lit(-1).alias("n")))
                  .groupBy(*_HASH).agg(F.sum("n").alias("n")).where("n <> 0"))
        counts = written(counts, "changes")
        new = now.where(within).join(counts.where("n > 0"), _HASH)
        copy = F.row_number().over(Window.partitionBy(*_HASH).orderBy(F.lit(1)))
        new.withColumn("_copy", copy).where("_copy <= n").select(*table.columns).write.parquet(f"{base}/{name}/added")
        (counts.where("n < 0").select(*_HASH, (-F.col("n")).cast("bigint").alias("copies"))
         .coalesce(1).write.parquet(f"{base}/{name}/removed"))
        weighted = [(F.col("n") * F.col(c).cast("decimal(20,0)")).alias(c) for c in _HASH]
        change = _totals(counts.select("n", *weighted))
        totals = _totals(tree)
        copied = spark.read.schema(table.schema).parquet(f"{base}/{name}/added").count()
        added, removed = counts.agg(*(F.coalesce(F.sum(F.greatest(sign * F.col("n"), F.lit(0))), F.lit(0)) for sign in (1, -1))).first()
        if copied != added or totals != tuple(old + new for old, new in zip(_totals(old_tree), change)):
            raise SnapshotNotVerifiedError(f"{name} changed while its snapshot was taken")
        report.append((label, name, parent, *checksum(*totals), added, removed, copied))
    spark.createDataFrame(report, INCREMENT_SCHEMA).coalesce(1).write.parquet(f"{base}/_manifest")
    return _manifest(spark, root, label, group)


def verify_increment(spark: SparkSession, root: str, label: str, group: str) -> DataFrame:
    """(table_name, restored): whether each table restored from a snapshot of changes is as it was when taken."""
    rows = [(r.table_name, fingerprint(read_state(spark, root, label, group, r.table_name)) == (r.row_count, r.checksum))
            for r in _manifest(spark, root, label, group).collect()]
    return spark.createDataFrame(rows, "table_name string, restored boolean")
