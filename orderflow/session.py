"""Session settings and shared work folders.

Jobs never pick a machine-local folder on their own. Anything that must outlive a
task (checkpoints, written intermediate tables, stream state) goes below the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# The setting that names the state store of streams.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Settings the jobs are written for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when it is measured to be small) and
# splits skewed shuffle partitions; UTC keeps every date and hour the same on
# every machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about 128 MB after coalescing; a partition five times
    # the median and over 256 MB counts as skewed and is split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (de-duplication keys, hourly counts) on local disk, not the heap.
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "orderflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_settings(spark: SparkSession) -> None:
    """Set what results depend on: UTC for every date and hour, and JSON objects that name a field
    twice, of which the last value counts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB on disk, not on the heap."""
    spark.conf.set(STATE_STORE, RECOMMENDED_CONF[STATE_STORE])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    found = None
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return found.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/orderflow-work/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared work folder and return it read back.

    The result has no lineage: a lost executor costs a read, not a recomputation,
    and the optimizer starts from the size of the written files.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
