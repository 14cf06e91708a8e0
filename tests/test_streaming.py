"""Stream ingestion: restart from a checkpoint, counts and de-duplication."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from orderflow.functions.events import valid_events, valid_records
from orderflow.sources.topic import read_topic, read_topic_stream
from orderflow.streaming import ingest


def _split_topic(spark, src: str, folder: str, parts: int = 3) -> list[str]:
    """Write the topic as ``parts`` files by offset range, to feed a stream file by file."""
    records = read_topic(spark, src)
    bounds = records.agg(F.min("offset"), F.max("offset")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part{i}")
        (records.where((F.col("offset") >= lo + i * step) & (F.col("offset") < lo + (i + 1) * step))
         .coalesce(1).write.parquet(path))
        paths.append(path)
    return paths


def test_stopped_stream_resumes_without_loss_or_repeat(spark, odd, out_dir):
    src = os.path.join(odd, "event_messages.parquet")
    parts = _split_topic(spark, src, os.path.join(out_dir, "staging"))
    topic = os.path.join(out_dir, "topic")
    os.makedirs(topic)
    index, checkpoint = os.path.join(out_dir, "index"), os.path.join(out_dir, "ckpt")

    def feed(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(topic, f"p{i}-{name}"))

    feed(0)
    ingest.run_to_end(ingest.start_ingest(read_topic_stream(spark, topic), index, checkpoint))
    first = ingest.read_index(spark, index).count()
    feed(1)
    feed(2)
    ingest.run_to_end(ingest.start_ingest(read_topic_stream(spark, topic), index, checkpoint))
    # A restart with nothing new adds nothing.
    ingest.run_to_end(ingest.start_ingest(read_topic_stream(spark, topic), index, checkpoint))
    docs = ingest.read_index(spark, index)
    expected = valid_events(read_topic(spark, src)).select("partition", "offset")
    assert 0 < first < docs.count()
    assert docs.count() == expected.count()
    assert docs.select("partition", "offset").distinct().count() == docs.count()
    assert docs.select("doc_id").distinct().count() == docs.count()
    rejects = ingest.read_rejects(spark, index).count()
    assert docs.count() + rejects == read_topic(spark, src).count()


def test_counts_and_dedupe_streams(spark, odd, out_dir):
    src = os.path.join(odd, "event_messages.parquet")
    counts_dir, dedupe_dir = os.path.join(out_dir, "counts"), os.path.join(out_dir, "dedupe")
    ingest.run_to_end(ingest.start_counts(read_topic_stream(spark, src), counts_dir,
                                          os.path.join(out_dir, "c1")))
    totals = ingest.total_counts(spark, counts_dir).agg(F.sum("received"), F.sum("indexed"),
                                                        F.sum("rejected")).first()
    records = read_topic(spark, src)
    assert totals[0] == records.count() and totals[0] == totals[1] + totals[2]
    ingest.run_to_end(ingest.start_dedupe(read_topic_stream(spark, src), dedupe_dir,
                                          os.path.join(out_dir, "c2")))
    deduped = spark.read.parquet(dedupe_dir)
    assert deduped.count() == valid_records(records).select("value").distinct().count()
    assert deduped.select("value").distinct().count() == deduped.count()


def test_batch_counts_add_up_after_a_restart(spark, odd, out_dir):
    parts = _split_topic(spark, os.path.join(odd, "event_messages.parquet"), os.path.join(out_dir, "staging"))
    topic, counts, ckpt = (os.path.join(out_dir, n) for n in ("topic", "counts", "ckpt"))
    os.makedirs(topic)
    for i, part in enumerate(parts):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(topic, f"p{i}-{name}"))
        ingest.run_to_end(ingest.start_counts(read_topic_stream(spark, topic), counts, ckpt))
    ingest.run_to_end(ingest.start_counts(read_topic_stream(spark, topic), counts, ckpt))
    assert spark.read.parquet(counts).select("batch").distinct().count() == len(parts)
    totals = ingest.total_counts(spark, counts).agg(F.sum("received"), F.sum(F.col("indexed") + F.col("rejected")))
    assert set(totals.first()) == {read_topic(spark, topic).count()}


def test_stateful_streams_keep_their_state_on_disk(spark, odd, out_dir):
    from orderflow.session import STATE_STORE

    spark.conf.unset(STATE_STORE)
    topic = read_topic_stream(spark, os.path.join(odd, "event_messages.parquet"))
    query = ingest.run_to_end(ingest.start_dedupe(topic, f"{out_dir}/data", f"{out_dir}/checkpoint"))
    assert "rocksdb" in str(query.recentProgress).lower()
