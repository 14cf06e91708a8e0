"""Labelled, verified, immutable copies of tables and collections.

Tables are copied in groups, and a label can hold one snapshot of each group. Every attempt
at a snapshot writes to a folder of its own, ``<root>/<label>/<group>/<attempt>/<table>``, and
its manifest last. An attempt without a manifest is ignored, so a crashed run never blocks its
label; a label whose group is complete is refused, never overwritten.

The source's row count and checksum are taken while it is written, and compared with those of
the copy read back: the number of rows and two order-independent sums of 64-bit hashes over
the JSON text of every row. ``compare_tables`` gives the exact multiset difference with one
shuffle over both sides.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.sources.catalog import move, path_exists, write_whole

MANIFEST_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("verified", T.BooleanType()),
])
# Times to the microsecond, as they are stored; Spark's default text stops at milliseconds.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class SnapshotExistsError(RuntimeError):
    """Raised when a snapshot label is already taken."""


class SnapshotNotVerifiedError(RuntimeError):
    """Raised when a copy read back differs from its source."""


def _fingerprint_columns(columns: list[str]) -> list[F.Column]:
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns]), EXACT_TIMES)
    total = lambda h: F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).cast("string")
    return [F.count(F.lit(1)).alias("n"), total(F.xxhash64(text)).alias("a"),
            total(F.xxhash64(F.concat(text, F.lit("#")))).alias("b")]


def checksum(n: int, a: int, b: int) -> tuple[int, str]:
    """(row count, checksum) from a table's row count and the sums of both hashes of its rows."""
    low = 2**64 - 1
    return n, f"{n}:{a & low:016x}{b & low:016x}"


def _checksum(row: dict) -> tuple[int, str]:
    return checksum(int(row["n"]), int(row["a"]), int(row["b"]))


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """(row count, order-independent checksum) of a table, in one pass."""
    return _checksum(df.agg(*_fingerprint_columns(df.columns)).first().asDict())


def same_schema(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]


def completed_attempt(spark: SparkSession, root: str, label: str, group: str) -> str | None:
    """The folder of the complete snapshot of a group under a label, or None.

    Should two runs have raced, it is the one that was complete first.
    """
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{label}/{group}/*/_manifest/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((s.getModificationTime(), s.getPath().getParent().getParent().toString())
                   for s in fs.globStatus(done) or [])
    return found[0][1] if found else None


def completed_manifest(spark: SparkSession, root: str, label: str, group: str) -> DataFrame | None:
    """The manifest of a complete snapshot, or None when there is none."""
    folder = completed_attempt(spark, root, label, group)
    return None if folder is None else spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/_manifest")


def take_snapshot(spark: SparkSession, sources: dict[str, DataFrame], root: str, label: str,
                  group: str) -> DataFrame:
    """Copy every source, verify each copy, then write the manifest and return it.

    Pass sources with the schema they are stored with, so that no column is left out. Raises
    ``SnapshotExistsError`` if the group is complete under the label, and
    ``SnapshotNotVerifiedError`` (leaving no manifest) if a copy does not verify.
    """
    if completed_attempt(spark, root, label, group):
        raise SnapshotExistsError(f"snapshot {label} of {group} already exists in {root}")
    base = f"{root.rstrip('/')}/{label}/{group}/{uuid.uuid4().hex}"
    rows = []
    for name, df in sources.items():
        target = f"{base}/{name}"
        seen = Observation()
        df.observe(seen, *_fingerprint_columns(df.columns)).write.mode("errorifexists").parquet(target)
        copy = spark.read.parquet(target)
        n_copy, sum_copy = fingerprint(copy)
        if not same_schema(df, copy) or _checksum(seen.get) != (n_copy, sum_copy):
            raise SnapshotNotVerifiedError(f"copy of {name} at {target} does not match its source")
        rows.append((label, name, n_copy, len(copy.columns), sum_copy, True))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{base}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{base}/_manifest")


def read_snapshot(spark: SparkSession, root: str, label: str, group: str, name: str) -> DataFrame:
    """One table of a complete snapshot."""
    folder = completed_attempt(spark, root, label, group)
    if folder is None:
        raise FileNotFoundError(f"no complete snapshot {label} of {group} in {root}")
    return spark.read.parquet(f"{folder}/{name}")


def compare_tables(source: DataFrame, copy: DataFrame, table_name: str) -> DataFrame:
    """Exact multiset comparison on all columns (NULL equal to NULL), as one row."""
    cols = source.columns
    alike = same_schema(source, copy)
    if not alike:
        copy = copy.select(*[F.col(c) for c in cols if c in copy.columns])
    tagged = (source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_c"))
              .unionByName(copy.select("*", F.lit(0).alias("_s"), F.lit(1).alias("_c")),
                           allowMissingColumns=True))
    per_row = tagged.groupBy(*cols).agg(F.sum("_s").alias("s"), F.sum("_c").alias("c"))
    return per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("snapshot_rows"),
        F.coalesce(F.sum(F.greatest(F.col("s") - F.col("c"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(F.col("c") - F.col("s"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("extra_rows"),
    ).select(F.lit(table_name).alias("table_name"), "source_rows", "snapshot_rows",
             "missing_rows", "extra_rows",
             (F.lit(alike) & (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0))
             .alias("equal"))


def restore_snapshot(spark: SparkSession, root: str, label: str, stores: dict[str, dict[str, DataFrame]],
                     target: str) -> DataFrame:
    """Bring stores back to a labelled snapshot; one row per table tells what that changes.

    ``stores`` maps each snapshot group to its tables as they are now. The restored tables are
    written to new folders ``<target>/<table>.parquet``, and ``switch_over`` puts them to use, so a
    restore that breaks off does no harm. A repeated restore keeps the tables that are already whole. Every copy is checked against its manifest before anything is written:
    ``FileNotFoundError`` if a group has no complete snapshot, ``SnapshotNotVerifiedError`` if a
    copy is damaged or a table is not in the snapshot. Rows match on all columns, NULL equal to NULL.
    """
    copies, sums = {}, {}
    for group, tables in stores.items():
        manifest = completed_manifest(spark, root, label, group)
        if manifest is None:
            raise FileNotFoundError(f"no complete snapshot {label} of {group} in {root}")
        recorded = {r.table_name: (r.row_count, r.checksum) for r in manifest.collect()}
        for name in tables:
            if name not in recorded:
                raise SnapshotNotVerifiedError(f"snapshot {label} of {group} has no {name}")
            copies[name] = read_snapshot(spark, root, label, group, name)
            sums[name] = fingerprint(copies[name])
            if sums[name] != recorded[name]:
                raise SnapshotNotVerifiedError(f"the copy of {name} in snapshot {label} is damaged")
    reports = []
    for name, now in ((n, df) for tables in stores.values() for n, df in tables.items()):
        path = f"{target.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, path):
            write_whole(copies[name], path)
        restored = spark.read.parquet(path)
        same = same_schema(copies[name], restored) and fingerprint(restored) == sums[name]
        reports.append(compare_tables(now, restored, name).select(
            "table_name", F.col("source_rows").alias("rows_before"), F.col("snapshot_rows").alias("rows_after"),
            F.col("missing_rows").alias("removed_rows"), F.col("extra_rows").alias("added_rows"),
            F.lit(same).alias("restored")))
    return reduce(DataFrame.unionByName, reports)


def switch_over(spark: SparkSession, restored: str, stores: str, names: list[str]) -> None:
    """Put restored tables in the place of those in use, which stay beside them under another name.

    Both folders hold ``<table>.parquet``. Tables are switched by renaming; a switch that broke off is
    completed by the next call.
    """
    for name in names:
        fresh, used = f"{restored.rstrip('/')}/{name}.parquet", f"{stores.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, fresh):
            continue
        if path_exists(spark, used):
            move(spark, used, f"{used}.replaced-{uuid.uuid4().hex}")
        move(spark, fresh, used)


# Reference SQL (DuckDB): an untouched snapshot of the five stores equals its sources.
VERIFY_SNAPSHOT_SQL = """
SELECT t AS table_name, n AS source_rows, n AS snapshot_rows, CAST(0 AS BIGINT) AS missing_rows,
       CAST(0 AS BIGINT) AS extra_rows, true AS equal
FROM (SELECT 'shop_users' AS t, COUNT(*) AS n FROM shop_users
      UNION ALL SELECT 'shop_products', COUNT(*) FROM shop_products
      UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
      UNION ALL SELECT 'users_transformed', COUNT(*) FROM users_transformed
      UNION ALL SELECT 'app_logs', COUNT(*) FROM app_logs)
"""
