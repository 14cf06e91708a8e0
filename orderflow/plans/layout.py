"""Clustered table layouts that let lookups skip files, and an audit of the skipping.

Parquet has no indexes; instead each table is range-partitioned on its lookup
column and sorted within each file, so every file covers a narrow, disjoint
range of that column and its min/max statistics let a filtered scan skip the
other files. Orders get a DATE column ``order_day`` beside ``order_date``,
because Parquet statistics on a TIMESTAMP_NTZ column do not prune files while a
DATE column does. Users are looked up by name and by e-mail, so their files follow
a Z-order curve over both: of n files, a lookup on either column reads about the
square root of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Target size of one clustered file: small enough that min/max statistics stay narrow
# and that one task can sort a file's rows in memory, where they take some ten times the space.
TARGET_FILE_BYTES = 32 * 1024 * 1024


def file_count(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files to write: the optimizer's size estimate over ``target_bytes``, one at least."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(1, -(-size // target_bytes))


def clustered(df: DataFrame, *cols: str, num_files: int | None = None) -> DataFrame:
    """Range-partition on ``cols`` into ``num_files`` files, each sorted.

    The file count is explicit (default: ``file_count``), so adaptive execution
    does not merge the ranges into a few wide files. Range boundaries come from
    a sample of the sort keys, so with a key as the last column even a day, a name
    or a NULL that many rows share is split into many files.
    """
    if not num_files:
        num_files = file_count(df)
    return df.repartitionByRange(num_files, *cols).sortWithinPartitions(*cols)


def range_bounds(df: DataFrame, column: str, ranges: int) -> list:
    """Values that cut ``column`` into at most ``ranges`` ranges of about as many rows each."""
    dealt = df.where(F.col(column).isNotNull()).select(column).repartitionByRange(ranges, column)
    return sorted(r["low"] for r in dealt.groupBy(F.spark_partition_id()).agg(F.min(column).alias("low")).collect())[1:]


def range_rank(column: str, bounds: list) -> F.Column:
    """How many of the sorted ``bounds`` the column has reached (NULL: 0), by binary search."""
    def search(low: int, high: int) -> F.Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) >= F.lit(bounds[middle]), search(middle + 1, high)).otherwise(search(low, middle))

    return search(0, len(bounds))


def zordered(df: DataFrame, *cols: str, key: str, num_files: int | None = None) -> DataFrame:
    """Files that are narrow in every one of ``cols``: ordered by the interleaved bits of their range ranks.

    Rows of the same ranks are ordered by ``cols`` and ``key``, so values that many rows share are
    still split into files of even size.
    """
    num_files = num_files or file_count(df)
    bits = -(-(num_files - 1).bit_length() // len(cols))
    ranks = [range_rank(c, range_bounds(df, c, 2**bits)) for c in cols]
    place = F.lit(0)
    for bit in range(bits):
        for i, rank in enumerate(ranks):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(cols) + i)
    order = ["_place", *cols, key]
    return (df.withColumn("_place", place).repartitionByRange(num_files, *order)
            .sortWithinPartitions(*order).drop("_place"))


def write_clustered(orders: DataFrame, users: DataFrame, products: DataFrame, out_dir: str,
                    num_files: int | None = None) -> dict[str, str]:
    """Write orders by date, users by name and e-mail and products by product name; every row kept."""
    paths = {t: f"{out_dir.rstrip('/')}/{t}" for t in ("orders", "users", "products")}
    (clustered(orders.withColumn("order_day", F.to_date("order_date")),
               "order_day", "order_date", "order_id", num_files=num_files)
     .write.mode("errorifexists").parquet(paths["orders"]))
    (zordered(users, "name", "email", key="user_id", num_files=num_files)
     .write.mode("errorifexists").parquet(paths["users"]))
    (clustered(products, "product_name", "product_id", num_files=num_files)
     .write.mode("errorifexists").parquet(paths["products"]))
    return paths


def file_ranges(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Per data file: row count, min/max of ``column`` and, given a range, the rows in it.

    One small aggregate over the file metadata column; the matching count shows
    the files an exact index would read, next to what min/max statistics allow.
    """
    v = F.col(column)
    matching = (F.count_if(v.between(F.lit(lo), F.lit(hi))) if lo is not None
                else F.lit(None).cast("bigint"))
    return (df.select(F.col("_metadata.file_path").alias("file_path"), v)
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min(column).alias("_lo"),
                 F.max(column).alias("_hi"), matching.alias("matching_rows")))


def audit_lookup(df: DataFrame, lookup: str, table_name: str, column: str, lo, hi) -> DataFrame:
    """Per file: whether a lookup on ``column`` in [lo, hi] must read it, judged by min/max,
    and how many of its rows actually match."""
    ranges = file_ranges(df, column, lo, hi)
    skip = (F.col("_hi") < F.lit(lo)) | (F.col("_lo") > F.lit(hi))
    return ranges.select(
        F.lit(lookup).alias("lookup"), F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"), "file_path", "n_rows",
        F.col("_lo").cast("string").alias("min_value"),
        F.col("_hi").cast("string").alias("max_value"),
        F.coalesce(~skip, F.lit(False)).alias("must_read"), "matching_rows")


def audit_layout(spark: SparkSession, paths: dict[str, str], user_name, product_name,
                 user_email, day_lo, day_hi) -> DataFrame:
    """Per lookup and file: rows, min/max of the lookup column, whether min/max statistics
    force a read, and the rows that match."""
    users = spark.read.parquet(paths["users"])
    products = spark.read.parquet(paths["products"])
    orders = spark.read.parquet(paths["orders"])
    parts = [
        audit_lookup(users, "user_by_name", "users", "name", user_name, user_name),
        audit_lookup(products, "product_by_name", "products", "product_name",
                     product_name, product_name),
        audit_lookup(orders, "orders_between", "orders", "order_day", day_lo, day_hi),
        audit_lookup(users, "user_by_email", "users", "email", user_email, user_email),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB): the clustered orders read back, with their calendar day.
WRITE_CLUSTERED_ORDERS_SQL = """
SELECT order_id, user_id, product_id, order_date, CAST(order_date AS DATE) AS order_day
FROM shop_orders
"""
