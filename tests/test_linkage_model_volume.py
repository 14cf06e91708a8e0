"""Record linkage against a brute-force union-find, the level model's held-out accuracy,
anomaly flags on a made-up hourly series."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter

from orderflow import schemas
from orderflow.operators import level_model, linkage, volume
from orderflow.sources.catalog import read_table


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for uid, _, _ in rows:
        parent.setdefault(uid, uid)
    first = {}
    for uid, name, email in rows:
        keys = []
        if email is not None:
            e = email.strip().lower()
            if e.count("@") == 1 and not e.startswith("@") and not e.endswith("@"):
                keys.append("e:" + e)
        if name is not None:
            n = " ".join(unicodedata.normalize("NFC", name).split()).casefold()
            if n:
                keys.append("n:" + n)
        for k in keys:
            if k in first:
                a, b = find(uid), find(first[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = uid
    cluster = {u: find(u) for u in parent}
    size = Counter(cluster.values())
    return {u: (c, size[c]) for u, c in cluster.items()}


def test_links_follow_chains(spark):
    users = spark.createDataFrame([
        (1, "Ana Ruiz", "ana@x.es"),
        (2, "ana  ruiz ", "other@x.es"),          # same name after folding
        (3, "Bo", " OTHER@x.es"),                  # same e-mail after trim and lower
        (4, "Straße", "a@b@c"),                    # e-mail with two '@' is not used
        (5, "STRASSE", None),                      # case folding: 'ß' and 'SS' agree
        (6, "", "@x.es"),                          # nothing usable
        (7, unicodedata.normalize("NFD", "José"), None),
        (8, "josé", None),
    ], schemas.SHOP_USERS)
    got = {r.user_id: (r.cluster_id, r.cluster_size)
           for r in linkage.link_user_records(users).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2), 6: (6, 1),
                   7: (7, 2), 8: (7, 2)}


def test_linkage_matches_brute_force(spark, odd, sf001):
    for folder in (odd, sf001):
        users = read_table(spark, folder, "shop_users")
        got = {r.user_id: (r.cluster_id, r.cluster_size)
               for r in linkage.link_user_records(users).collect()}
        rows = {(r.user_id, r.name, r.email) for r in users.collect()}
        assert got == _brute_force_clusters(rows)


def test_level_model_held_out_accuracy(spark, sf001):
    logs = read_table(spark, sf001, "app_logs")
    train, test = logs.randomSplit([0.7, 0.3], seed=11)
    scores = level_model.accuracy(level_model.fit_level_model(train), test)
    assert scores["all"] >= 0.85 and scores["error"] >= 0.70
    labelled = level_model.label_logs(logs)
    assert labelled.count() == logs.count()
    assert labelled.where("predicted_level IS NULL").count() == \
        logs.where("message IS NULL").count()


def test_volume_flags_spikes_and_drops(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for h in range(72):
        n = 20 + (h % 3)
        if h == 40:
            n = 90
        if h == 60:
            continue                       # an hour with no events at all
        rows.append((start + dt.timedelta(hours=h), "INFO", n))
    rows += [(start + dt.timedelta(hours=h), None, 1) for h in range(0, 72, 5)]
    counts = spark.createDataFrame(rows, "window_start timestamp, event_type string, n_events bigint")
    flagged = {(r.window_start.replace(tzinfo=None), r.event_type): r.status
               for r in volume.score_hours(counts).where("status IS NOT NULL").collect()}
    assert flagged == {(dt.datetime(2024, 1, 2, 16), "INFO"): "spike",
                       (dt.datetime(2024, 1, 3, 12), "INFO"): "drop"}


def test_volume_flags_a_type_that_falls_silent(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(start + dt.timedelta(hours=h), "INFO", 30) for h in range(72)]
    rows += [(start + dt.timedelta(hours=h), "ERROR", 30) for h in range(48)]
    # One event from a producer whose clock is far ahead.
    rows.append((dt.datetime(5138, 1, 1, tzinfo=dt.timezone.utc), "ERROR", 1))
    counts = spark.createDataFrame(rows, "window_start timestamp, event_type string, n_events bigint")
    end = int((start + dt.timedelta(hours=72)).timestamp()) * 1_000_000
    scored = volume.score_hours(counts, until=end)
    assert scored.count() == 72 + 48 + 24 + 1
    silent = scored.where("status = 'drop'").orderBy("window_start").collect()
    assert {r.event_type for r in silent} == {"ERROR"}
    assert silent[0].window_start.replace(tzinfo=None) == dt.datetime(2024, 1, 3)
