"""Loading documents into external stores: a document store and a search index.

A store is a Spark data source named by its format and options. File formats (JSON by
default) keep each part of a load in a folder of its own, which a repeated load of that part
replaces. A connector (``format="mongodb"``, ``format="org.elasticsearch.spark.sql"``, ...)
gets the rows in append mode; set its options so that a document replaces the one with the
same id. Ids here depend only on what is loaded, so repeating a load is harmless either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.codes import random_code
from orderflow.functions.events import checked_records, event_fields, rejected_records, valid_records
from orderflow.functions.text import rewrite_email_domain, upper_name
from orderflow.operators.documents import row_digest
from orderflow.operators.events import DECODED_EVENTS_SQL
from orderflow.sources.catalog import path_exists

USER_DOCUMENT = "_id string, user_id bigint, name string, email string, unique_code string"
INDEX_DOCUMENT = ("doc_id string, user_id bigint, event_type string, message string, event_time timestamp, "
                  "source string")
_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass
class Store:
    """Where documents go: a folder of files, or (without ``path``) a connector's options."""

    path: str | None = None
    format: str = "json"
    options: dict[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return {**(_JSON_OPTIONS if self.format == "json" else {}), **self.options}

    def put(self, docs: DataFrame, part: str) -> None:
        """Store ``docs``; with files, in place of what an earlier attempt at ``part`` stored."""
        writer = docs.write.format(self.format).options(**self._options())
        if self.path is None:
            writer.mode("append").save()
        else:
            writer.mode("overwrite").save(f"{self.path}/part={part}")

    def exists(self, spark: SparkSession) -> bool:
        """Whether anything was ever stored; a connector's target is taken to be there."""
        return self.path is None or path_exists(spark, self.path)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """All documents the store holds."""
        names = T.StructType.fromDDL(schema).fieldNames()
        reader = spark.read.format(self.format).options(**self._options()).schema(schema)
        return (reader.load(self.path) if self.path else reader.load()).select(*names)


def load_user_documents(users: DataFrame, store: Store, run_id: str) -> None:
    """Transform the distinct user rows and store one document each; no rows, no write.

    ``_id`` names the run and the checksum of the user row, so a retry of the run finds its own
    documents and no other run's. NULLs are stored as null fields.
    """
    if users.isEmpty():
        return
    docs = users.select("user_id", "name", "email").distinct().select(
        F.concat(F.lit(f"{run_id}-"), row_digest("user_id", "name", "email")).alias("_id"), "user_id",
        upper_name(F.col("name")).alias("name"), rewrite_email_domain(F.col("email")).alias("email"),
        random_code().alias("unique_code"))
    store.put(docs, run_id)


def index_documents(records: DataFrame) -> DataFrame:
    """One document per valid event: its id, typed fields, and the whole JSON text as ``source``."""
    doc_id = F.concat_ws("-", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return (valid_records(records)
            .select(doc_id.alias("doc_id"), *event_fields(), F.col("value").cast("string").alias("source"))
            .drop("event_seconds"))


def start_search_index(records: DataFrame, index: Store, rejects: Store, checkpoint: str,
                       trigger: dict | None = None):
    """Start streaming valid events into ``index`` and the other records, raw, into ``rejects``.

    A micro-batch that is delivered again, after a crash or a restart, has the same number and
    the same records, so it replaces its own documents. Its records are read and checked once for
    both stores, and kept on the executors' disks meanwhile.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        checked = checked_records(batch.drop("key", "timestamp_type")).persist(StorageLevel.DISK_ONLY)
        try:
            index.put(index_documents(checked), str(batch_id))
            rejects.put(rejected_records(checked), str(batch_id))
        finally:
            checked.unpersist()

    return (records.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


LOAD_SEARCH_INDEX_SQL = DECODED_EVENTS_SQL + """
SELECT r.topic || '-' || r."partition" || '-' || r."offset" AS doc_id, ev.user_id, ev.event_type, ev.message,
       ev.event_time, decode(r.value) AS source
FROM ev JOIN event_messages r ON r."partition" = ev."partition" AND r."offset" = ev."offset"
"""
