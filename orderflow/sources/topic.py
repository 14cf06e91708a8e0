"""Reading a topic of raw event records, as a table or as an unbounded stream.

Records have the shape Spark's Kafka source produces (topic, partition, offset,
timestamp, timestamp_type, key, value). A topic kept as Parquet files is read with
the declared schema; a live Kafka topic is read with the ``kafka`` format, which
must be on the classpath (it is not bundled with Spark, so that path is not
exercised by this repository's tests).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow import schemas
from orderflow.sources.catalog import spread


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of a topic stored as Parquet, a file or a folder (see ``catalog.spread``)."""
    return spread(spark.read.schema(schemas.TOPIC_RECORDS).parquet(path))


def read_topic_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The records of a Parquet topic as a stream, from the first file on.

    ``path`` may name a folder that new files land in, or one file; a single file
    is read through its folder with a glob filter on its name.
    """
    reader = spark.readStream.schema(schemas.TOPIC_RECORDS).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """A Kafka topic as a stream from its earliest offsets (needs the Kafka connector).

    ``minPartitions`` defaults to the session's cores, so a topic with fewer
    partitions than cores is split into offset ranges by the source itself,
    with no shuffle, and the JSON decoding uses the whole cluster.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true")
              .option("minPartitions", str(spark.sparkContext.defaultParallelism)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type") \
        .select(*schemas.TOPIC_RECORDS.fieldNames())
