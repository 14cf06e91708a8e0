"""The user transform and the transformed-users collection."""

from __future__ import annotations

import re

import pytest

from orderflow import schemas

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
UUID_SHAPE = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$")


@pytest.fixture()
def users(spark):
    return spark.createDataFrame([
        (1, "Straße", "ana@shop.es"),
        (2, "ñandú", ""),
        (3, " Luz ", "a@b@c"),
        (4, None, " Up@Case.COM "),
        (5, "Eve", None),
        (5, "Eve", None),
    ], schemas.SHOP_USERS)


def _py_transform(name, email):
    up = None if name is None else name.upper()
    mail = None if email is None else email.split("@")[0] + "@example.com"
    return up, mail


def test_upsert_actions_match_a_brute_force_merge(spark, sf001, out_dir):
    from orderflow import jobs
    from orderflow.sources.catalog import read_table

    docs = read_table(spark, sf001, "users_transformed").collect()
    users = {(r.user_id, r.name, r.email) for r in read_table(spark, sf001, "shop_users").collect()}
    latest = {}
    for d in docs:
        if d.user_id not in latest or d.doc_id > latest[d.user_id].doc_id:
            latest[d.user_id] = d
    rows_of = {}
    for u, n, e in users:
        rows_of.setdefault(u, []).append((n, e))
    expected = {}
    for uid, rows in rows_of.items():
        doc = latest.get(uid)
        if len(rows) > 1:
            if doc is not None:
                expected[uid] = (doc.name, doc.email, doc.unique_code, "conflict")
            continue
        name, email = _py_transform(*rows[0])
        if doc is None:
            expected[uid] = (name, email, None, "inserted")
        else:
            same = (doc.name, doc.email) == (name, email)
            expected[uid] = (name, email, doc.unique_code, "unchanged" if same else "updated")
    for uid, doc in latest.items():
        if uid not in rows_of:
            expected[uid] = (doc.name, doc.email, doc.unique_code, "kept")
    got = {r.user_id: (r.name, r.email, r.unique_code, r.action) for r in
           jobs.upsert_users_transformed(spark, sf001, out_path=f"{out_dir}/merged").collect()}
    assert set(got) == set(expected)
    for uid, (name, email, code, action) in expected.items():
        g = got[uid]
        assert g[0] == name and g[1] == email and g[3] == action, (uid, g, expected[uid])
        if code is not None:
            assert g[2] == code
        else:
            assert UUID4.match(g[2])
