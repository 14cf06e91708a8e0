"""Approximate jobs checked against exact answers computed in the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.functions.events import valid_events
from orderflow.functions.timeutil import seconds_between, utc_date
from orderflow.sources.catalog import read_table, table_path
from orderflow.sources.topic import read_topic


def _rank_ok(values: np.ndarray, q: float, estimate: float, tol: float = 0.01) -> bool:
    n = len(values)
    at_most = np.sum(values <= estimate + 1e-9)
    at_least = np.sum(values >= estimate - 1e-9)
    return at_most >= (q - tol) * n and at_least >= (1 - q - tol) * n


def test_daily_active_users_within_five_percent(spark, sf001):
    records = read_topic(spark, table_path(sf001, "event_messages"))
    ev = valid_events(records).where("user_id IS NOT NULL AND event_time IS NOT NULL")
    exact = {r.d: (r.u, r.n) for r in ev.groupBy(utc_date(F.col("event_time")).alias("d"))
             .agg(F.countDistinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect()}
    est = {r.event_date: (r.est_users, r.n_events)
           for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    assert set(est) == set(exact)
    for day, (u, n) in exact.items():
        assert abs(est[day][0] - u) <= 0.05 * u and est[day][1] == n


def test_lateness_quantiles_rank_within_one_percent(spark, sf001):
    records = read_topic(spark, table_path(sf001, "event_messages"))
    ev = (valid_events(records).where("event_time IS NOT NULL")
          .select(utc_date(F.col("broker_time")).alias("d"),
                  seconds_between(F.col("broker_time"), F.col("event_time")).alias("late"))
          .toPandas())
    for r in jobs.approx_event_lateness_quantiles(spark, sf001).collect():
        values = ev.loc[ev.d == r.broker_date, "late"].to_numpy()
        assert r.n_events == len(values)
        for q, est in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, q, est)


def test_spend_quantiles_rank_within_one_percent(spark, sf001):
    totals = np.array([float(r.total_sales) for r in jobs.sales_by_customer(spark, sf001).collect()
                       if r.total_sales is not None])
    rows = jobs.approx_customer_spend_quantiles(spark, sf001).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        assert r.n_customers == len(totals) and _rank_ok(totals, r.q, r.spend)


def test_heavy_users_meet_the_bounds(spark, sf001):
    records = read_topic(spark, table_path(sf001, "event_messages"))
    ev = valid_events(records)
    total = ev.count()
    exact = {r.user_id: r.n for r in ev.where("user_id IS NOT NULL").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.user_id: r.est_events for r in jobs.approx_top_event_users(spark, sf001).collect()}
    for u, n in exact.items():
        if n >= 0.01 * total:
            assert u in got
        if n < 0.009 * total:
            assert u not in got
    for u, est in got.items():
        assert abs(est - exact[u]) <= 0.001 * total


def test_extract_table_is_the_table(spark, odd):
    got = jobs.extract_table(spark, odd)
    source = read_table(spark, odd, "shop_orders")
    assert got.schema == source.schema
    assert got.exceptAll(source).count() == 0 and source.exceptAll(got).count() == 0
