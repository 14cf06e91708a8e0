"""Snapshots, the hourly user load and the log store."""

from __future__ import annotations

import os

import pytest

from orderflow import jobs
from orderflow.plans import snapshots
from orderflow.sources.catalog import read_table


def test_snapshot_copies_verifies_and_refuses_a_used_label(spark, odd, out_dir):
    manifest = {r.table_name: r for r in jobs.snapshot_tables(spark, odd, root=out_dir).collect()}
    assert set(manifest) == {"shop_users", "shop_products", "shop_orders"}
    for name, row in manifest.items():
        assert row.verified and row.label == "20240701030000"
        assert row.row_count == read_table(spark, odd, name).count()
    with pytest.raises(snapshots.SnapshotExistsError):
        jobs.snapshot_tables(spark, odd, root=out_dir)


def test_verify_snapshot_finds_no_difference_in_an_untouched_copy(spark, odd, out_dir):
    rows = jobs.verify_snapshot(spark, odd, root=None).collect()
    assert len(rows) == 5
    assert all(r.equal and r.missing_rows == 0 and r.extra_rows == 0 for r in rows)


def test_compare_tables_counts_missing_and_extra_rows(spark):
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    copy = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k int, v string")
    row = snapshots.compare_tables(src, copy, "t").first()
    assert (row.source_rows, row.snapshot_rows, row.missing_rows, row.extra_rows, row.equal) == \
        (3, 3, 1, 1, False)


def test_user_load_appends_per_run_and_a_retry_replaces_its_run(spark, odd, out_dir):
    collection = f"{out_dir}/users_transformed"
    first = jobs.run_user_etl(spark, odd, "2024-07-01T03:00:00+00:00", collection).count()
    before = spark.read.parquet(collection).count()
    jobs.run_user_etl(spark, odd, "2024-07-01T03:00:00+00:00", collection)
    assert spark.read.parquet(collection).count() == before
    jobs.run_user_etl(spark, odd, "2024-07-01T04:00:00+00:00", collection)
    assert spark.read.parquet(collection).count() == before + first
    distinct_users = read_table(spark, odd, "shop_users").distinct().count()
    assert first == distinct_users


def test_snapshot_then_etl_loads_only_after_both_snapshots(spark, odd, out_dir):
    report = {(r.step, r.table_name): (r.rows, r.status)
              for r in jobs.snapshot_then_etl(spark, odd, root=f"{out_dir}/snap",
                                              collection_path=f"{out_dir}/coll").collect()}
    assert all(status == "ok" for _, status in report.values())
    assert report[("user_etl", "users_transformed")][0] == \
        read_table(spark, odd, "shop_users").distinct().count()
    # A retry of the same label reuses the verified snapshots and replaces its load.
    again = {(r.step, r.table_name): r.rows
             for r in jobs.snapshot_then_etl(spark, odd, root=f"{out_dir}/snap",
                                             collection_path=f"{out_dir}/coll").collect()}
    assert again[("user_etl", "users_transformed")] == report[("user_etl", "users_transformed")][0]


def test_ingest_logs_stamps_missing_times(spark, odd, out_dir):
    stored = jobs.ingest_logs(spark, odd, store_path=out_dir)
    source = read_table(spark, odd, "app_logs")
    assert stored.count() == source.count()
    assert stored.where("timestamp IS NULL OR log_date IS NULL").count() == 0


def test_clustered_layout_lets_lookups_skip_files(spark, sf001, out_dir):
    from pyspark.sql import functions as F

    audit = jobs.audit_layout(spark, sf001, out_dir=out_dir)
    per_lookup = {r.lookup: (r.files, r.must_read) for r in audit.groupBy("lookup").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("must_read").cast("int")).alias("must_read")).collect()}
    for lookup in ("user_by_name", "user_by_email", "product_by_name", "orders_between"):
        files, must_read = per_lookup[lookup]
        assert 1 <= must_read < files / 2
    rows = spark.read.parquet(f"{out_dir}/orders").count()
    assert rows == read_table(spark, sf001, "shop_orders").count()


def test_both_snapshots_share_a_label_and_can_be_verified(spark, odd, out_dir):
    jobs.snapshot_tables(spark, odd, root=out_dir)
    jobs.snapshot_collections(spark, odd, root=out_dir)
    assert all(r.equal for r in jobs.verify_snapshot(spark, odd, root=out_dir).collect())
    hourly = f"{out_dir}/hourly"
    jobs.snapshot_then_etl(spark, odd, root=hourly)
    assert all(r.equal for r in jobs.verify_snapshot(spark, odd, root=hourly).collect())


def test_a_snapshot_keeps_fields_that_no_schema_declares(spark, out_dir):
    rows = spark.createDataFrame([(1, "Ana", "vip"), (2, None, None)], "user_id bigint, name string, tier string")
    rows.write.parquet(f"{out_dir}/shop_users.parquet")
    jobs.snapshot_tables(spark, out_dir, root=f"{out_dir}/snap")
    copy = snapshots.read_snapshot(spark, f"{out_dir}/snap", "20240701030000", "tables", "shop_users")
    assert sorted(copy.collect()) == sorted(rows.collect()) and copy.columns == rows.columns


def test_the_checksum_sees_a_microsecond(spark):
    one, other = (spark.sql(f"SELECT TIMESTAMP '2024-01-01 00:00:00.00000{n}' AS t") for n in (1, 2))
    assert snapshots.fingerprint(one) != snapshots.fingerprint(other)


def test_an_unfinished_snapshot_does_not_block_its_label(spark, odd, out_dir):
    # What a run leaves that stopped before its manifest: a table in an attempt's folder.
    spark.range(3).write.parquet(f"{out_dir}/20240701030000/tables/stopped/shop_users")
    with pytest.raises(FileNotFoundError):
        snapshots.read_snapshot(spark, out_dir, "20240701030000", "tables", "shop_users")
    report = jobs.snapshot_then_etl(spark, odd, root=out_dir).collect()
    assert {r.status for r in report} == {"ok"}


def test_the_collection_copied_is_the_one_loaded(spark, odd, out_dir):
    collection = f"{out_dir}/collection"
    first = jobs.run_user_etl(spark, odd, "2024-07-01T02:00:00+00:00", collection).count()
    report = jobs.snapshot_then_etl(spark, odd, root=f"{out_dir}/snap", collection_path=collection)
    assert {r.table_name: r.rows for r in report.where("step = 'snapshot_collections'").collect()}[
        "users_transformed"] == first


def test_a_failed_snapshot_blocks_the_load(spark, odd, out_dir, monkeypatch):
    import os

    monkeypatch.setattr(snapshots, "fingerprint", lambda copy: (0, "damaged"))
    report = {(r.step, r.table_name): (r.rows, r.status)
              for r in jobs.snapshot_then_etl(spark, odd, root=f"{out_dir}/snap",
                                              collection_path=f"{out_dir}/coll").collect()}
    assert report[("user_etl", "users_transformed")] == (0, "skipped")
    assert all(status == "failed" for (step, _), (_, status) in report.items()
               if step == "snapshot_tables")
    assert not os.path.exists(f"{out_dir}/coll")


def test_a_lookup_reads_few_rows_of_the_layout(spark, sf001, out_dir):
    from orderflow.plans import layout

    t = {n: read_table(spark, sf001, f"shop_{n}") for n in ("orders", "users", "products")}
    layout.write_clustered(t["orders"], t["users"], t["products"], out_dir, num_files=16)
    lo, hi = "2024-03-01 00:00:00", "2024-03-31 00:00:00"
    found = jobs.orders_between(spark, sf001, lo, hi, layout_dir=out_dir)
    assert sorted(found.collect()) == sorted(jobs.orders_between(spark, sf001, lo, hi).collect())
    files = spark.read.parquet(f"{out_dir}/orders").selectExpr("_metadata.file_path AS f", "order_day")
    hit = files.where("order_day BETWEEN '2024-03-01' AND '2024-03-31'").select("f").distinct()
    assert 1 <= hit.count() <= 3


def test_missing_dates_spread_over_files_and_small_tables_are_one_file(spark, out_dir):
    from orderflow.plans import layout

    orders = spark.range(4000).selectExpr("id AS order_id", "CAST(NULL AS timestamp_ntz) AS order_date")
    layout.clustered(orders, "order_date", "order_id", num_files=4).write.parquet(f"{out_dir}/many")
    sizes = [r["count"] for r in spark.read.parquet(f"{out_dir}/many").groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 2000
    assert layout.file_count(orders) == 1


def test_audit_counts_the_matching_rows(spark, sf001, out_dir):
    from pyspark.sql import functions as F

    audit = jobs.audit_layout(spark, sf001, out_dir=out_dir)
    got = {r.lookup: r.m for r in audit.groupBy("lookup").agg(F.sum("matching_rows").alias("m"))
           .collect()}
    users = read_table(spark, sf001, "shop_users")
    name = users.where("user_id = 1").agg(F.min("name")).first()[0]
    email = users.where("user_id = 1").agg(F.min("email")).first()[0]
    assert got["user_by_name"] == users.where(F.col("name") == name).count()
    assert got["user_by_email"] == users.where(F.col("email") == email).count()
    assert audit.where("matching_rows > 0 AND NOT must_read").count() == 0


def test_restore_brings_back_lost_rows_and_refuses_a_damaged_snapshot(spark, out_dir):
    users = spark.createDataFrame([(1, "Ana"), (1, "Ana"), (2, None)], "user_id long, name string")
    snapshots.take_snapshot(spark, {"users": users}, f"{out_dir}/root", "monday", "tables")
    now = spark.createDataFrame([(1, "Ana"), (3, "Eva")], users.schema)
    row = snapshots.restore_snapshot(spark, f"{out_dir}/root", "monday", {"tables": {"users": now}},
                                     f"{out_dir}/first").first()
    assert tuple(row) == ("users", 2, 3, 1, 2, True)
    restored = spark.read.parquet(f"{out_dir}/first/users.parquet")
    again = snapshots.restore_snapshot(spark, f"{out_dir}/root", "monday", {"tables": {"users": restored}},
                                       f"{out_dir}/second").first()
    assert tuple(again) == ("users", 3, 3, 0, 0, True)

    with pytest.raises(FileNotFoundError):
        snapshots.restore_snapshot(spark, f"{out_dir}/root", "tuesday", {"tables": {"users": now}}, f"{out_dir}/third")
    # A row too many, added by the test, damages the copy.
    folder = snapshots.completed_attempt(spark, f"{out_dir}/root", "monday", "tables")
    now.limit(1).write.mode("append").parquet(f"{folder}/users")
    with pytest.raises(snapshots.SnapshotNotVerifiedError):
        snapshots.restore_snapshot(spark, f"{out_dir}/root", "monday", {"tables": {"users": now}}, f"{out_dir}/third")
    assert not os.path.exists(f"{out_dir}/third")


def test_restored_stores_take_over_also_after_a_break(spark, out_dir):
    old, new = (spark.createDataFrame([(n,)], "n long") for n in (1, 2))
    for name in ("a", "b", "c"):
        old.write.parquet(f"{out_dir}/stores/{name}.parquet")
    snapshots.take_snapshot(spark, {"a": new, "b": new, "c": new}, f"{out_dir}/root", "monday", "g")
    stores = {"g": {n: spark.read.parquet(f"{out_dir}/stores/{n}.parquet") for n in ("a", "b", "c")}}
    # As if an earlier restore had broken off while it wrote, and its switch after one table and a half.
    new.write.parquet(f"{out_dir}/target/a.parquet.attempt-1")
    for _ in range(2):
        restored = snapshots.restore_snapshot(spark, f"{out_dir}/root", "monday", stores, f"{out_dir}/target")
        assert all(r["restored"] for r in restored.collect())
    snapshots.switch_over(spark, f"{out_dir}/target", f"{out_dir}/stores", ["a"])
    os.rename(f"{out_dir}/stores/b.parquet", f"{out_dir}/stores/b.parquet.replaced-1")
    for _ in range(2):
        snapshots.switch_over(spark, f"{out_dir}/target", f"{out_dir}/stores", ["a", "b", "c"])
        assert [spark.read.parquet(f"{out_dir}/stores/{n}.parquet").first()["n"] for n in ("a", "b", "c")] == [2, 2, 2]


def test_user_layout_splits_a_value_that_most_rows_share(spark, out_dir):
    from orderflow.plans import layout

    users = spark.range(4000).selectExpr("id AS user_id", "IF(id % 3 = 0, NULL, concat('n', id)) AS name",
                                         "IF(id % 2 = 0, 'same@example.com', concat(id, '@x')) AS email")
    layout.zordered(users, "name", "email", key="user_id", num_files=16).write.parquet(f"{out_dir}/users")
    found = spark.read.parquet(f"{out_dir}/users")
    sizes = [r["count"] for r in found.groupBy("_metadata.file_path").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 500 and sorted(found.collect()) == sorted(users.collect())


def test_clustered_files_fit_in_one_tasks_memory(spark):
    from orderflow.plans import layout

    assert layout.file_count(spark.range(20_000_000)) == 5  # 160 MB, which one task would sort otherwise
