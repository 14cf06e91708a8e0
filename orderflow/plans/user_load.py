"""The hourly user load: extract users, transform them, append documents.

Documents are appended under a ``load_label=<run label>`` partition of the
collection with dynamic partition overwrite, so the collection keeps earlier
documents, a user gains one document per run, and retrying a run replaces
that run's documents instead of adding them twice. Codes are random, so the
returned rows are read back from what was written, never recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.codes import new_doc_id
from orderflow.functions.timeutil import as_utc, run_label
from orderflow.operators import documents


def append_user_documents(users: DataFrame, collection_path: str, run_time,
                          on_null: str = "fail") -> DataFrame:
    """Transform ``users`` and append the documents to the collection; return them.

    Empty input writes nothing. With ``on_null='fail'`` a NULL name or email
    raises before anything is written.
    """
    spark = users.sparkSession
    label = run_label(run_time)
    docs = documents.transform_users(users, on_null=on_null)
    if users.isEmpty():
        return spark.createDataFrame([], "user_id bigint, name string, email string, unique_code string")
    load_seconds = int(as_utc(run_time).timestamp())
    (docs.select(new_doc_id(load_seconds).alias("doc_id"), *documents.DOC_FIELDS)
     .withColumn("load_label", F.lit(label))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_label").parquet(collection_path))
    return (spark.read.parquet(collection_path).where(F.col("load_label") == label)
            .select(*documents.DOC_FIELDS))


def seed_collection(docs: DataFrame, collection_path: str, label: str = "initial") -> None:
    """Store existing documents as the collection's first load partition."""
    docs.withColumn("load_label", F.lit(label)).write.mode("errorifexists") \
        .partitionBy("load_label").parquet(collection_path)


def write_merged_collection(merged: DataFrame, out_path: str, run_time) -> DataFrame:
    """Write the merged one-document-per-user collection; new documents get new ids."""
    spark = merged.sparkSession
    load_seconds = int(as_utc(run_time).timestamp())
    (merged.withColumn("doc_id", F.coalesce(F.col("doc_id"), new_doc_id(load_seconds)))
     .write.mode("errorifexists").parquet(out_path))
    return spark.read.parquet(out_path)
