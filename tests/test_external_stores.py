"""Loads into external stores, the migration's retry, and hand-made rows for the log and order analytics."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from orderflow import jobs
from orderflow.functions import events
from orderflow.operators.error_context import error_context
from orderflow.operators.logs import log_patterns
from orderflow.plans.external import INDEX_DOCUMENT, USER_DOCUMENT, Store, load_user_documents
from orderflow.sources.catalog import read_table

USERS = "user_id bigint, name string, email string"


def test_documents_load_once_per_run_and_keep_their_text(spark, out_dir):
    # Names made up for the test: quotes, line breaks, emoji, decomposed letters and NULLs.
    rows = [(1, 'A "B"\n\r\t\\', "a@b@c"), (2, "é \U0001F600  ", None), (3, None, ""), (3, None, ""), (3, "", "")]
    users, store = spark.createDataFrame(rows, USERS), Store(out_dir)
    for run in ("r1", "r1", "r2"):
        load_user_documents(users, store, run)
    docs = store.read(spark, USER_DOCUMENT).collect()
    assert len(docs) == 8 and len({d["_id"] for d in docs}) == 8 and len({d.unique_code for d in docs}) == 8
    assert {(d.user_id, d.name, d.email) for d in docs} == {
        (1, 'A "B"\n\r\t\\', "a@example.com"), (2, "É \U0001F600  ", None),
        (3, None, "@example.com"), (3, "", "@example.com")}
    lines = [json.loads(line) for f in Path(out_dir).rglob("*.json") for line in f.read_text().split("\n") if line]
    assert all(set(line) == {"_id", "user_id", "name", "email", "unique_code"} for line in lines)


def test_no_users_write_nothing(spark, out_dir):
    load_user_documents(spark.createDataFrame([], USERS), Store(f"{out_dir}/store"), "r1")
    assert not Path(out_dir, "store").exists()


def test_a_load_without_users_returns_earlier_documents(spark, out_dir):
    store = Store(f"{out_dir}/store")
    spark.createDataFrame([], USERS).write.parquet(f"{out_dir}/empty/shop_users.parquet")
    assert jobs.load_document_store(spark, f"{out_dir}/empty", store=store).count() == 0
    load_user_documents(spark.createDataFrame([(1, "a", "b")], USERS), store, "r1")
    assert jobs.load_document_store(spark, f"{out_dir}/empty", store=store).count() == 1


def test_a_restarted_index_load_repeats_nothing(spark, odd, out_dir):
    index, rejects = Store(f"{out_dir}/index"), Store(f"{out_dir}/rejects", "parquet")
    first = jobs.load_search_index(spark, odd, index, rejects, f"{out_dir}/ckpt").count()
    jobs.load_search_index(spark, odd, index, rejects, f"{out_dir}/ckpt")
    docs = index.read(spark, INDEX_DOCUMENT)
    assert docs.count() == first == docs.select("doc_id").distinct().count()
    assert first + spark.read.parquet(f"{out_dir}/rejects").count() == read_table(spark, odd, "event_messages").count()


def test_records_are_checked_once_for_the_index_and_the_rejects(spark, odd, monkeypatch):
    batches, parsed = [], events._parsed
    monkeypatch.setattr(events, "_parsed", lambda records: batches.append(records) or parsed(records))
    jobs.load_search_index(spark, odd)
    assert len(batches) == 1


def test_a_repeated_migration_adds_nothing(spark, odd, out_dir):
    def state():
        return [spark.read.parquet(f"{out_dir}/{n}").count() for n in ("shop_users", "shop_products", "shop_orders", "order_moves")]

    moves = sorted(jobs.migrate_flat_orders(spark, odd, out_dir).collect())
    before = state()
    assert sorted(jobs.migrate_flat_orders(spark, odd, out_dir).collect()) == moves and state() == before
    assert before[2] == read_table(spark, odd, "shop_orders").count() + len(moves)


def test_a_migration_that_broke_off_in_its_first_copy_can_be_repeated(spark, odd, out_dir):
    # What a copy leaves behind that was stopped: an attempt without its table.
    read_table(spark, odd, "shop_users").limit(3).write.parquet(f"{out_dir}/shop_users.parquet.attempt-1")
    (Path(out_dir) / "shop_users.attempt-2").mkdir()
    expected = jobs.migrate_flat_orders(spark, odd).collect()
    assert sorted(jobs.migrate_flat_orders(spark, odd, out_dir).collect()) == sorted(expected)


def test_patterns_ignore_numbers_spacing_and_unicode_form(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("a", 1, t, "error ", "café 12  ms"), ("b", 1, t, "INFO", " café 7\nms "), ("c", 2, None, None, "Café 1 ms"),
            ("d", None, None, "ERROR", None)]
    logs = spark.createDataFrame(rows, "doc_id string, user_id bigint, timestamp timestamp, level string, message string")
    assert {(r.pattern, r.n_logs, r.n_errors, r.n_users) for r in log_patterns(logs).collect()} == {
        ("café # ms", 2, 1, 1), ("Café # ms", 1, 0, 1), (None, 1, 1, 0)}


def test_an_error_finds_the_last_event_however_long_before(spark):
    def at(seconds):
        return dt.datetime.fromtimestamp(1_700_000_000 + seconds)

    # Events made up for the test: (offset, user, seconds), all of partition 0.
    events = [(0, 1, 0), (1, 1, 100), (2, 1, 100), (3, 1, 5000), (4, 2, 0)]
    records = spark.createDataFrame(
        [("t", 0, o, at(s), 0, None, bytearray(json.dumps({"user_id": u, "timestamp": 1_700_000_000 + s}).encode()))
         for o, u, s in events],
        "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary")
    logs = spark.createDataFrame(
        [("a", 1, at(100), "ERROR", "x"), ("b", 1, at(4999), "error", "x"), ("c", 1, at(-1), "ERROR", "x"),
         ("d", None, at(100), "ERROR", "x"), ("e", 2, None, "ERROR", "x"), ("f", 1, at(9000), "INFO", "x")],
        "doc_id string, user_id bigint, timestamp timestamp, level string, message string")
    assert {r.doc_id: (r.offset, r.seconds_before) for r in error_context(logs, records).collect()} == {
        "a": (2, 0.0), "b": (2, 4899.0), "c": (None, None), "d": (None, None), "e": (None, None)}
