"""Named jobs: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stores as ``<name>.parquet``. Jobs that
write (snapshots, loads, appends, streams) take an output folder; when none is
given they use a fresh folder below the session's ``spark.checkpoint.dir``.
Parameters keep the defaults the reports were written with.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.timeutil import ntz_literal, run_label, utc_literal
from orderflow.operators import (activity, dependencies, documents, error_context as error_contexts,
                                 error_paths as paths_before_errors, events, integrity, level_model, linkage, logs, lookups,
                                 normalize, recommendations, reports, retention, similar_names as name_typos, summaries, volume)
from orderflow.plans import external, layout, migration, publishing, snapshots, user_load
from orderflow.plans import tables as table_plans
from orderflow.session import pin_settings, work_path
from orderflow.sources import relational
from orderflow.sources.catalog import Tables, path_exists, read_optional, read_stored, read_table, table_path, write_whole
from orderflow.sources.topic import read_topic, read_topic_stream
from orderflow.streaming import ingest, silence

log = logging.getLogger(__name__)

# The reports' date range: all of 2024, where the upper bound is midnight at the
# start of 31 December, so later orders that day are outside it.
RANGE_LO = "2024-01-01 00:00:00"
RANGE_HI = "2024-12-31 00:00:00"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    pin_settings(spark)
    return Tables(spark, tables_dir)


# Reports ---------------------------------------------------------------------

def order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.order_details(t.shop_orders, t.shop_users, t.shop_products)


def orders_in_range(spark: SparkSession, tables_dir: str, lo: str = RANGE_LO,
                    hi: str = RANGE_HI) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.orders_in_range(t.shop_orders, t.shop_users, t.shop_products,
                                   ntz_literal(lo), ntz_literal(hi))


def sales_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.sales_by_customer(t.shop_orders, t.shop_users, t.shop_products)


def top_customers(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.top_customers(t.shop_orders, t.shop_users, t.shop_products, k)


def sales_by_customer_in_range(spark: SparkSession, tables_dir: str, lo: str = RANGE_LO,
                               hi: str = RANGE_HI) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.sales_by_customer_in_range(t.shop_orders, t.shop_users, t.shop_products,
                                              ntz_literal(lo), ntz_literal(hi))


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.customers_without_orders(t.shop_users, t.shop_orders)


def users_left_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.users_left_orders(t.shop_users, t.shop_orders)


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.sales_by_product(t.shop_orders, t.shop_products)


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return reports.monthly_sales(t.shop_orders, t.shop_products)


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    t = _tables(spark, tables_dir)
    return recommendations.product_recommendations(t.shop_orders, t.shop_products, k)


# Lookups ---------------------------------------------------------------------

def _users(spark: SparkSession, tables_dir: str, layout_dir: str | None) -> DataFrame:
    """The users table, or with the output folder of ``write_clustered_orders`` its users, where
    lookups by name and by e-mail skip most files."""
    users = _tables(spark, tables_dir).shop_users
    return users if layout_dir is None else spark.read.parquet(f"{layout_dir}/users")


def user_by_name(spark: SparkSession, tables_dir: str, name: str | None = None,
                 layout_dir: str | None = None) -> DataFrame:
    """Default name: that of user 1."""
    users = _users(spark, tables_dir, layout_dir)
    if name is None:
        name = lookups.first_value(users, "name", "user_id", 1)
    return lookups.user_by_name(users, name)


def user_by_email(spark: SparkSession, tables_dir: str, email: str | None = None,
                  layout_dir: str | None = None) -> DataFrame:
    """Default email: that of user 1."""
    users = _users(spark, tables_dir, layout_dir)
    if email is None:
        email = lookups.first_value(users, "email", "user_id", 1)
    return lookups.user_by_email(users, email)


def product_by_name(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Default name: that of product 1."""
    t = _tables(spark, tables_dir)
    products = t.shop_products
    if name is None:
        name = lookups.first_value(products, "product_name", "product_id", 1)
    return lookups.product_by_name(products, name)


def orders_between(spark: SparkSession, tables_dir: str, lo: str = RANGE_LO,
                   hi: str = RANGE_HI, layout_dir: str | None = None) -> DataFrame:
    """Orders dated in [lo, hi]; with the output folder of ``write_clustered_orders``, the lookup
    reads its orders and skips the files of other days."""
    t = _tables(spark, tables_dir)
    orders = t.shop_orders if layout_dir is None else spark.read.parquet(f"{layout_dir}/orders")
    return lookups.orders_between(orders, ntz_literal(lo), ntz_literal(hi))


# Integrity -------------------------------------------------------------------

def primary_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return integrity.primary_key_violations(t.shop_users, t.shop_products, t.shop_orders)


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return integrity.unique_violations(t.shop_users, t.shop_products)


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return integrity.orphan_orders(t.shop_orders, t.shop_users, t.shop_products)


def integrity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return integrity.integrity_summary(t.shop_users, t.shop_products, t.shop_orders)


def checked_append_orders(spark: SparkSession, tables_dir: str, target_path: str | None = None,
                          violations_path: str | None = None) -> DataFrame:
    """Append shop_orders as one checked batch to an orders table (new and empty by default).

    The number of violations per rule is appended to the table at ``violations_path``.
    """
    t = _tables(spark, tables_dir)
    if target_path is None:
        target_path = work_path(spark, "orders")
        table_plans.create_table(spark, target_path, "shop_orders")
    result, violations = table_plans.checked_append_orders(
        t.shop_orders, target_path, t.shop_users, t.shop_products)
    violations_path = violations_path or work_path(spark, "append-violations")
    (spark.createDataFrame([(target_path, rule, n) for rule, n in violations.items()],
                           "target string, rule string, violations bigint")
     .coalesce(1).write.mode("append").parquet(violations_path))
    if any(violations.values()):
        log.warning("append to %s refused, see %s", target_path, violations_path)
    return result


def append_orders_quarantine(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Append the valid distinct shop_orders rows and quarantine the others with a reason."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "orders-quarantine")
    return table_plans.append_with_quarantine(
        t.shop_orders, f"{out_dir}/orders", f"{out_dir}/quarantine", t.shop_users, t.shop_products)


# Normalization of the flat order table ---------------------------------------

def normalize_flat_orders(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write users, products, orders and price conflicts; return the normalized orders."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "normalized")
    return table_plans.normalize_flat_orders(t.flat_orders, out_dir)["orders"]


def flat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.flat_customers(_tables(spark, tables_dir).flat_orders)


def flat_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.flat_products(_tables(spark, tables_dir).flat_orders)


def flat_price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.price_conflicts(_tables(spark, tables_dir).flat_orders)


def flat_order_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.order_duplicates(_tables(spark, tables_dir).flat_orders)


def flat_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize.price_history(_tables(spark, tables_dir).flat_orders)


def flat_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the flat table determine which others, to derive its normal form."""
    return dependencies.dependencies(_tables(spark, tables_dir).flat_orders)


def _working_copy(spark: SparkSession, tables_dir: str, name: str, target: str | None) -> str:
    """The table to append to; by default a fresh copy, so the source stays untouched."""
    if target is None:
        target = work_path(spark, name)
        read_table(spark, tables_dir, name).write.mode("errorifexists").parquet(target)
    return target


def append_new_customers(spark: SparkSession, tables_dir: str,
                         users_path: str | None = None) -> DataFrame:
    """Key the flat table's unknown customer names after the largest user_id and append them."""
    t = _tables(spark, tables_dir)
    users_path = _working_copy(spark, tables_dir, "shop_users", users_path)
    users = table_plans.read_back(spark, users_path, "shop_users")
    start = normalize.max_key(users, "user_id") + 1
    fresh = normalize.new_customers(t.flat_orders, users)
    return table_plans.append_new_rows(fresh, users_path, "shop_users", "user_id", start)


def append_new_products(spark: SparkSession, tables_dir: str,
                        products_path: str | None = None) -> DataFrame:
    """Key the flat table's unknown product names after the largest product_id and append them."""
    t = _tables(spark, tables_dir)
    products_path = _working_copy(spark, tables_dir, "shop_products", products_path)
    products = table_plans.read_back(spark, products_path, "shop_products")
    start = normalize.max_key(products, "product_id") + 1
    fresh = normalize.new_products(t.flat_orders, products)
    return table_plans.append_new_rows(fresh, products_path, "shop_products", "product_id", start)


def migrate_flat_orders(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Move the flat orders into the users, products and orders tables of ``out_dir``.

    Tables that ``out_dir`` (a fresh folder by default) lacks are first copied there from
    ``tables_dir``. Returns which order each legacy order became.
    """
    out_dir = out_dir or work_path(spark, "migrated")
    paths = [f"{out_dir}/{name}" for name in table_plans.RELATIONAL]
    for name, path in zip(table_plans.RELATIONAL, paths):
        if not path_exists(spark, path):
            write_whole(read_table(spark, tables_dir, name), path)
    users, products, orders = paths
    return migration.migrate_flat_orders(_tables(spark, tables_dir).flat_orders, users, products, orders,
                                         f"{out_dir}/order_moves")


# Event topic -----------------------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    return read_topic(spark, table_path(tables_dir, "event_messages"))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.decode_events(_records(spark, tables_dir))


def event_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_rejects(_records(spark, tables_dir))


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records per UTC day and reason."""
    return events.reject_reasons(_records(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.late_events(_records(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.duplicate_messages(_records(spark, tables_dir))


def top_event_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return events.top_event_users(_records(spark, tables_dir), k)


def approx_top_event_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.heavy_event_users(_records(spark, tables_dir), 0.01)


def event_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.event_activity(_records(spark, tables_dir))


def search_events(spark: SparkSession, tables_dir: str, term: str = "error", user_id=None,
                  event_type=None, time_from=None, time_to=None) -> DataFrame:
    return events.search_events(
        _records(spark, tables_dir), term, user_id, event_type,
        None if time_from is None else utc_literal(time_from),
        None if time_to is None else utc_literal(time_to))


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.daily_active_users(_records(spark, tables_dir))


def approx_event_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.lateness_quantiles(_records(spark, tables_dir))


def approx_customer_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    totals = reports.customer_totals(t.shop_orders, t.shop_users, t.shop_products)
    return reports.spend_quantiles(totals)


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions over the decoded events (batch form; the stream form indexes first)."""
    return events.sessions(events.decode_events(_records(spark, tables_dir)), gap_minutes)


def events_with_users_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return events.with_users(events.decode_events(_records(spark, tables_dir)), t.shop_users)


def event_volume_anomalies(spark: SparkSession, tables_dir: str, history_hours: int = 24,
                           min_history: int = 12, threshold: float = 4.0,
                           hourly_counts_dir: str | None = None) -> DataFrame:
    """Hours whose event count per type departs from the preceding hours (spikes and drops).

    With ``hourly_counts_dir`` (the output folder of ``event_activity_stream``),
    the hours the live stream has emitted are scored instead of a batch count
    over the whole topic.
    """
    if hourly_counts_dir is not None:
        counts = ingest.closed_hours(spark, hourly_counts_dir)
        return (volume.score_hours(counts, history_hours, min_history, threshold)
                .where(F.col("status").isNotNull()))
    return volume.volume_anomalies(_records(spark, tables_dir), history_hours, min_history,
                                   threshold)


def rolling_activity(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Active users and delivery delay of the 30 days up to each day, from stored hourly summaries.

    Without ``store_dir``, the topic is first summarised into a fresh store.
    """
    if store_dir is None:
        store_dir = work_path(spark, "hourly-summaries")
        summaries.add_summaries(_records(spark, tables_dir), store_dir, "first")
    return summaries.rolling_activity(summaries.read_summaries(spark, store_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return activity.user_activity(t.shop_users, t.shop_orders, t.shop_products,
                                  _records(spark, tables_dir), t.app_logs)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each starting month who order again in later months."""
    return retention.customer_retention(_tables(spark, tables_dir).shop_orders)


def error_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the user of each error log did last before it."""
    return error_contexts.error_context(_tables(spark, tables_dir).app_logs, _records(spark, tables_dir))


def error_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of user actions that at least 1% of all paths to an error share."""
    pin_settings(spark)
    return paths_before_errors.error_paths(_records(spark, tables_dir))


# Application logs ------------------------------------------------------------

def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.level_counts(_tables(spark, tables_dir).app_logs)


def search_logs(spark: SparkSession, tables_dir: str, term: str = "fallo", level=None,
                time_from=None, time_to=None) -> DataFrame:
    return logs.search_logs(
        _tables(spark, tables_dir).app_logs, term, level,
        None if time_from is None else utc_literal(time_from),
        None if time_to is None else utc_literal(time_to))


def top_error_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return logs.top_error_users(_tables(spark, tables_dir).app_logs, k)


def repeated_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.repeated_logs(_tables(spark, tables_dir).app_logs)


def log_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages that differ only in their numbers, as patterns with volume and time span."""
    return logs.log_patterns(_tables(spark, tables_dir).app_logs)


def log_level_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a level model on the records with a canonical level and label every record."""
    return level_model.label_logs(_tables(spark, tables_dir).app_logs)


# Users -----------------------------------------------------------------------

def similar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names that are probably one name with a typing mistake."""
    return name_typos.similar_names(_tables(spark, tables_dir).shop_users)


def link_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of user ids sharing a normalized e-mail or name, followed transitively."""
    return linkage.link_user_records(_tables(spark, tables_dir).shop_users)


# Transformed-users collection ------------------------------------------------

def transform_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict transform: fails before producing anything when a name or email is NULL."""
    return documents.transform_users(_tables(spark, tables_dir).shop_users, on_null="fail")


def transform_users_keep_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.transform_users(_tables(spark, tables_dir).shop_users, on_null="keep")


def transform_users_repeatable(spark: SparkSession, tables_dir: str,
                               run_id: str = "20240101000000") -> DataFrame:
    return documents.transform_users(_tables(spark, tables_dir).shop_users, on_null="keep",
                                     run_id=run_id)


def latest_user_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.latest_documents(_tables(spark, tables_dir).users_transformed)


def stale_user_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return documents.stale_documents(t.users_transformed, t.shop_users)


def user_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.document_duplicates(_tables(spark, tables_dir).users_transformed)


def compact_user_history(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one row per change of a user's name or e-mail instead of one document per load."""
    out_path = out_path or work_path(spark, "user-history")
    (documents.document_history(_tables(spark, tables_dir).users_transformed)
     .write.mode("errorifexists").parquet(out_path))
    return spark.read.parquet(out_path)


# Streams over the event topic -------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str, base: str | None) -> tuple[str, str]:
    base = base or work_path(spark, name)
    return f"{base}/data", f"{base}/checkpoint"


def _record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_settings(spark)
    return read_topic_stream(spark, table_path(tables_dir, "event_messages"))


def ingest_event_stream(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Index every valid event of the topic (read as a stream) and set rejects apart."""
    data, checkpoint = _stream_dirs(spark, "event-index", base_dir)
    ingest.run_to_end(ingest.start_ingest(_record_stream(spark, tables_dir), data, checkpoint))
    return ingest.read_index(spark, data).select(*ingest.INDEX_COLUMNS)


def ingest_counts(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Totals per topic partition after the whole topic was consumed as a stream."""
    data, checkpoint = _stream_dirs(spark, "ingest-counts", base_dir)
    ingest.run_to_end(ingest.start_counts(_record_stream(spark, tables_dir), data, checkpoint))
    return ingest.total_counts(spark, data)


def dedupe_event_stream(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    data, checkpoint = _stream_dirs(spark, "event-dedupe", base_dir)
    ingest.run_to_end(ingest.start_dedupe(_record_stream(spark, tables_dir), data, checkpoint))
    return spark.read.parquet(data)


def events_with_users(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    data, checkpoint = _stream_dirs(spark, "events-with-users", base_dir)
    users = _tables(spark, tables_dir).shop_users
    ingest.run_to_end(ingest.start_enrich(_record_stream(spark, tables_dir), users, data, checkpoint))
    return spark.read.parquet(data).select("partition", "offset", "user_id", "event_type",
                                           "event_time", "name", "email", "known_user")


def load_search_index(spark: SparkSession, tables_dir: str, index: external.Store | None = None,
                      rejects: external.Store | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the valid events of the topic into a search index; return the documents it holds.

    By default the index is a fresh folder of JSON files, and the other records go to Parquet.
    """
    base = work_path(spark, "search-index")
    index = index or external.Store(f"{base}/index")
    rejects = rejects or external.Store(f"{base}/rejects", "parquet")
    ingest.run_to_end(external.start_search_index(_record_stream(spark, tables_dir), index, rejects,
                                                  checkpoint or f"{base}/checkpoint"))
    return index.read(spark, external.INDEX_DOCUMENT)


def silent_event_types(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """One alert per time that an event type stopped arriving for over six hours, from the live stream."""
    data, checkpoint = _stream_dirs(spark, "silent-types", base_dir)
    ingest.run_to_end(silence.start_silence_watch(_record_stream(spark, tables_dir), data, checkpoint))
    return silence.raised_alerts(spark, data)


def event_activity_stream(spark: SparkSession, tables_dir: str, base_dir: str | None = None) -> DataFrame:
    """Hourly counts by type as the live stream emits them (closed hours only)."""
    data, checkpoint = _stream_dirs(spark, "event-activity", base_dir)
    query = ingest.run_to_end(
        ingest.start_hourly_activity(_record_stream(spark, tables_dir), data, checkpoint))
    if late := ingest.late_drops(query):
        log.warning("%d late rows are missing from the hourly counts", late)
    return ingest.closed_hours(spark, data)


def user_sessions_from_stream(spark: SparkSession, tables_dir: str, gap_minutes: int = 30,
                              base_dir: str | None = None) -> DataFrame:
    """Keep the topic's timed events as a stream, then sessionize all of them, however late."""
    data, checkpoint = _stream_dirs(spark, "session-events", base_dir)
    ingest.run_to_end(ingest.start_session_events(_record_stream(spark, tables_dir), data,
                                                  checkpoint))
    return events.sessions(spark.read.parquet(data), gap_minutes)


# Extract, layout and audit ----------------------------------------------------

def extract_table(spark: SparkSession, tables_dir: str, table: str = "shop_orders") -> DataFrame:
    """A whole relational table, every row and column, read in parallel with its declared schema."""
    pin_settings(spark)
    return relational.extract_files(spark, table_path(tables_dir, table), table)


def write_clustered_orders(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Rewrite the three tables clustered for lookups; return the orders read back."""
    t = _tables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "clustered")
    paths = layout.write_clustered(t.shop_orders, t.shop_users, t.shop_products, out_dir)
    return spark.read.parquet(paths["orders"]).select(
        "order_id", "user_id", "product_id", "order_date", "order_day")


def audit_layout(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 num_files: int = 16) -> DataFrame:
    """Files each of the four indexed lookups must read in a freshly clustered layout.

    Each table is written as ``num_files`` files, so that small tables too show what is skipped.
    """
    t = _tables(spark, tables_dir)
    out_dir = out_dir or work_path(spark, "clustered")
    paths = layout.write_clustered(t.shop_orders, t.shop_users, t.shop_products, out_dir, num_files)
    users, products = t.shop_users, t.shop_products
    return layout.audit_layout(
        spark, paths,
        lookups.first_value(users, "name", "user_id", 1),
        lookups.first_value(products, "product_name", "product_id", 1),
        lookups.first_value(users, "email", "user_id", 1),
        dt.date.fromisoformat(RANGE_LO[:10]), dt.date.fromisoformat(RANGE_HI[:10]))


# Snapshots and the hourly load --------------------------------------------------

RUN_TIME = "2024-07-01T03:00:00+00:00"
RELATIONAL = table_plans.RELATIONAL
COLLECTIONS = table_plans.COLLECTIONS
SNAPSHOT_GROUPS = {"tables": RELATIONAL, "collections": COLLECTIONS}


def _sources(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    return {n: read_stored(spark, tables_dir, n) for n in names}


def snapshot_tables(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                    root: str | None = None) -> DataFrame:
    """Copy, verify and label the three relational tables; return the manifest."""
    pin_settings(spark)
    root = root or work_path(spark, "snapshots")
    return snapshots.take_snapshot(spark, _sources(spark, tables_dir, RELATIONAL), root,
                                   run_label(run_time), "tables")


def snapshot_collections(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                         root: str | None = None) -> DataFrame:
    """Copy, verify and label the two document collections (missing ones count as empty)."""
    pin_settings(spark)
    root = root or work_path(spark, "snapshots")
    return snapshots.take_snapshot(spark, _sources(spark, tables_dir, COLLECTIONS), root,
                                   run_label(run_time), "collections")


def verify_snapshot(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                    root: str | None = None) -> DataFrame:
    """Compare the snapshots of tables and collections under a label with their sources, row for row.

    With no ``root``, first takes both snapshots into a fresh folder.
    """
    pin_settings(spark)
    label = run_label(run_time)
    if root is None:
        root = work_path(spark, "snapshots")
        snapshot_tables(spark, tables_dir, run_time, root)
        snapshot_collections(spark, tables_dir, run_time, root)
    parts = [snapshots.compare_tables(source, snapshots.read_snapshot(spark, root, label, group, n), n)
             for group, names in SNAPSHOT_GROUPS.items()
             for n, source in _sources(spark, tables_dir, names).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_document_store(spark: SparkSession, tables_dir: str, run_id: str = "20240701030000",
                        store: external.Store | None = None) -> DataFrame:
    """Load the transformed users into a document store; return all documents it then holds.

    By default the store is a fresh folder of JSON files.
    """
    store = store or external.Store(work_path(spark, "document-store"))
    users = _tables(spark, tables_dir).shop_users
    external.load_user_documents(users, store, run_id)
    if not store.exists(spark):
        return spark.createDataFrame([], external.USER_DOCUMENT).withColumnRenamed("_id", "doc_id")
    return store.read(spark, external.USER_DOCUMENT).withColumnRenamed("_id", "doc_id")


def run_user_etl(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                 collection_path: str | None = None, on_null: str = "keep") -> DataFrame:
    """Extract all users, transform them and append the documents; return this run's documents.

    By default the collection is a fresh copy of ``users_transformed``.
    """
    t = _tables(spark, tables_dir)
    if collection_path is None:
        collection_path = work_path(spark, "users_transformed")
        user_load.seed_collection(read_optional(spark, tables_dir, "users_transformed"),
                                  collection_path)
    return user_load.append_user_documents(t.shop_users, collection_path, run_time, on_null)


def snapshot_then_etl(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                      root: str | None = None, collection_path: str | None = None) -> DataFrame:
    """Snapshot tables, then collections, and load users only when both verified.

    Both snapshots share the run's label. A retry of the same label reuses the
    completed snapshots and reruns the load, which replaces that run's documents. With
    ``collection_path``, the collection copied is the one there, as it is before the load.
    """
    pin_settings(spark)
    label = run_label(run_time)
    root = root or work_path(spark, "snapshots")
    report = []
    ok = True
    for group, names in SNAPSHOT_GROUPS.items():
        step = f"snapshot_{group}"
        try:
            manifest = snapshots.completed_manifest(spark, root, label, group)
            if manifest is None:
                sources = _sources(spark, tables_dir, names)
                if "users_transformed" in sources and collection_path and path_exists(spark, collection_path):
                    sources["users_transformed"] = spark.read.parquet(collection_path)
                manifest = snapshots.take_snapshot(spark, sources, root, label, group)
            for r in manifest.collect():
                report.append((step, r["table_name"], int(r["row_count"]),
                               "ok" if r["verified"] else "failed"))
                ok = ok and bool(r["verified"])
        except (snapshots.SnapshotNotVerifiedError, snapshots.SnapshotExistsError) as err:
            log.error("%s failed: %s", step, err)
            report.extend((step, n, 0, "failed") for n in names)
            ok = False
    if ok:
        docs = run_user_etl(spark, tables_dir, run_time, collection_path)
        report.append(("user_etl", "users_transformed", docs.count(), "ok"))
    else:
        report.append(("user_etl", "users_transformed", 0, "skipped"))
    return spark.createDataFrame(report, "step string, table_name string, rows bigint, status string")


def upsert_users_transformed(spark: SparkSession, tables_dir: str, run_time: str = RUN_TIME,
                             out_path: str | None = None) -> DataFrame:
    """Merge current users into the collection, one document per user, with the action taken."""
    t = _tables(spark, tables_dir)
    out_path = out_path or work_path(spark, "users_transformed_merged")
    merged = documents.merge_documents(t.users_transformed, t.shop_users)
    written = user_load.write_merged_collection(merged, out_path, run_time)
    conflicts = written.where(F.col("action") == "conflict").count()
    if conflicts:
        log.warning("%d user ids have several distinct rows and were not merged", conflicts)
    return written.select("user_id", "name", "email", "unique_code", "action")


# Logs into the store, events onto the topic -------------------------------------

INGEST_TIME = "2024-07-01T00:00:00+00:00"


def ingest_logs(spark: SparkSession, tables_dir: str, run_time: str = INGEST_TIME,
                store_path: str | None = None) -> DataFrame:
    """Append app_logs to a log store partitioned by log_date; return the stored records.

    Records are gathered by day before the write, so a day gets a few files of even size
    instead of one from every task.
    """
    t = _tables(spark, tables_dir)
    store_path = store_path or work_path(spark, "log-store")
    stamped = logs.stamp_logs(t.app_logs, utc_literal(run_time))
    stamped.hint("rebalance", "log_date").write.mode("append").partitionBy("log_date").parquet(store_path)
    return spark.read.parquet(store_path).select(*logs.LOG_COLUMNS, "log_date")


def publish_events(spark: SparkSession, tables_dir: str, topic_path: str | None = None,
                   topic: str = "user_events") -> DataFrame:
    """Publish one JSON event per log document to a topic; return the messages parsed back."""
    t = _tables(spark, tables_dir)
    topic_path = topic_path or work_path(spark, "topic")
    publishing.publish_logs_as_events(t.app_logs, topic_path, topic)
    return publishing.read_back_published(spark, topic_path)
