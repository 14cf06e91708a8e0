"""Users erased from every store."""

from __future__ import annotations

import datetime as dt

import pytest

from orderflow import schemas
from orderflow.functions.events import named_users
from orderflow.operators.reports import sales_by_product
from orderflow.plans.erasure import NotErasedError, erase_users
from orderflow.session import pin_settings

AT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
# Records made up for the test: what they name, whether valid events or not.
NAMING = [(b"20", None), (b"20", b"{"), (None, b'{"user_id": 20}'), (b"3", b'{"user_id": "20", "message": 5}'),
          (b"20", b'{"user_id": 20}'), (None, b'{"user_id": 1, "user_id": 20}')]
OTHERS = [(None, None), (b"020", None), (b"x", b"\xff"), (b"3", b'{"user_id": 3}'), (None, b'[{"user_id": 20}]'),
          (None, b'{"user_id": 20} {}'), (None, b'{"user_id": 20.5}'), (None, b'{"a": {"user_id": 20}}'), (None, b'{"user_id": " 20"}')]


def _stores(spark):
    pin_settings(spark)
    rows = {
        "shop_users": [(20, "a", "a@x"), (20, "a", "a@x"), (3, None, None)],
        "shop_orders": [(1, 20, 7, None), (1, 20, 7, None), (2, 3, 7, None), (3, None, 8, None)],
        "users_transformed": [("d1", 20, "A", None, "c"), ("d2", 3, "B", None, "d")],
        "app_logs": [("l1", 20, AT, "INFO", "m"), ("l2", None, AT, None, None), ("l3", 40, None, None, None)],
        "event_messages": [("t", 0, i, AT, 0, k, v) for i, (k, v) in enumerate(NAMING + OTHERS + OTHERS[:2])],
    }
    return {name: spark.createDataFrame(r, schemas.TABLES[name]) for name, r in rows.items()}


def _requests(spark):
    return spark.createDataFrame([(20,), (20,), (40,), (None,), (60,)], "user_id long")


def test_every_store_forgets_the_users(spark, out_dir):
    stores = _stores(spark)
    report = {r.table_name: tuple(r)[1:] for r in erase_users(spark, stores, _requests(spark), out_dir).collect()}
    n = len(OTHERS) + 2
    assert report == {"shop_users": (3, 2, 0, 1), "shop_orders": (4, 0, 2, 4), "users_transformed": (2, 1, 0, 1),
                      "app_logs": (3, 2, 0, 1), "event_messages": (n + len(NAMING), len(NAMING), 0, n)}
    after = {name: spark.read.schema(df.schema).parquet(f"{out_dir}/{name}.parquet") for name, df in stores.items()}
    kept = sorted(((r.key, r.value) for r in after["event_messages"].collect()), key=str)
    assert kept == sorted(OTHERS + OTHERS[:2], key=str)
    assert sorted(tuple(r) for r in after["shop_orders"].select("order_id", "user_id").fillna(-1).collect()) == [
        (1, -1), (1, -1), (2, 3), (3, -1)]
    products = spark.createDataFrame([(7, "p", None), (8, "q", None)], schemas.SHOP_PRODUCTS)
    assert sales_by_product(after["shop_orders"], products).collect() == sales_by_product(stores["shop_orders"], products).collect()
    again = erase_users(spark, after, _requests(spark), f"{out_dir}/again").collect()
    assert all(r.erased_rows == r.changed_rows == 0 for r in again)


def test_a_run_that_broke_off_is_finished(spark, out_dir):
    stores = _stores(spark)
    whole = erase_users(spark, stores, _requests(spark), f"{out_dir}/whole").collect()
    erase_users(spark, dict(list(stores.items())[:2]), _requests(spark), f"{out_dir}/broken")
    assert erase_users(spark, stores, _requests(spark), f"{out_dir}/broken").collect() == whole


def test_a_table_that_still_names_a_user_is_refused(spark, out_dir):
    stores = _stores(spark)
    stores["shop_users"].write.parquet(f"{out_dir}/shop_users.parquet")
    with pytest.raises(NotErasedError):
        erase_users(spark, stores, _requests(spark), out_dir)


def test_ids_beyond_a_bigint_name_nobody(spark):
    records = spark.createDataFrame([("t", 0, 0, AT, 0, b"9" * 30, b'{"user_id": "' + b"9" * 30 + b'"}')], schemas.TOPIC_RECORDS)
    assert named_users(records).select("key_user", "value_user").first()[:] == (None, None)
