"""A folder of Parquet tables, one ``<name>.parquet`` file or folder per table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tasks to deal a topic's records to before they are decoded. Unset, the scan's own tasks decode
# them, which is right for files of many row groups. Set it where a topic lies in a few files that
# cannot be split; the records are then shuffled once.
DECODE_TASKS_SETTING = "spark.orderflow.topic.decodeTasks"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly to as many tasks as ``spark.orderflow.topic.decodeTasks`` asks for, if it is set.

    Column pruning still reaches the scan. Catalyst pushes plain filters below the repartition,
    so work meant to run spread out must not be a filter (see ``functions.events.valid_records``).
    """
    tasks = df.sparkSession.conf.get(DECODE_TASKS_SETTING, None)
    return df.repartition(int(tasks)) if tasks else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (every column, every row)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_stored(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table as it is stored, with every column that any of its files has.

    A missing table reads as empty, with its declared schema.
    """
    path = table_path(tables_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.TABLES[name])
    return spark.read.option("mergeSchema", "true").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the path's own file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; fails if ``target`` exists."""
    jvm = spark.sparkContext._jvm
    old, new = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    fs = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(new) or not fs.rename(old, new):
        raise FileExistsError(f"cannot move {source} to {target}")


def write_whole(df: DataFrame, path: str) -> None:
    """Write a table that appears under ``path`` only once it is complete, so a write that broke off can be repeated."""
    attempt = f"{path}.attempt-{uuid.uuid4().hex}"
    df.write.parquet(attempt)
    move(df.sparkSession, attempt, path)


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table that may not exist yet; a missing table reads as empty."""
    path = table_path(tables_dir, name)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.TABLES[name])
    return read_table(spark, tables_dir, name)


class Tables:
    """Shortcut for reading the stores of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
