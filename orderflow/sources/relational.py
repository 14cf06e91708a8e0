"""Extracting a whole relational table in parallel ranges of its key.

From a JDBC store, the key's bounds are read first and the table is then read by
``numPartitions`` parallel range queries (rows outside the bounds, and NULL
keys, land in the first or last range, so nothing is missed). From Parquet files
the read is split by file blocks, which is already parallel. Either way the
declared schema is enforced, and the multiset of rows does not depend on the split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow import schemas


def extract_jdbc(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``num_partitions`` ranges of the numeric ``key``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
        properties=props).first()
    lo = 0 if bounds[0] is None else int(bounds[0])
    hi = lo if bounds[1] is None else int(bounds[1])
    df = spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, num_partitions), properties=props)
    declared = schemas.TABLES.get(table)
    if declared is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared])


def extract_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table stored as Parquet with its declared schema."""
    return spark.read.schema(schemas.TABLES[table]).parquet(path)


# Reference SQL (DuckDB): the extract is the table itself.
EXTRACT_TABLE_SQL = """
SELECT order_id, user_id, product_id, order_date FROM shop_orders
"""
