"""Application log analytics: daily level counts, search, top error users, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.text import message_pattern, normalize_level, search_text
from orderflow.functions.timeutil import utc_date

LOG_COLUMNS = ["doc_id", "user_id", "timestamp", "level", "message"]


def stamp_logs(logs: DataFrame, run_time: F.Column) -> DataFrame:
    """Incoming records with a NULL timestamp stamped with ``run_time``, plus log_date (UTC)."""
    return (logs.select(*LOG_COLUMNS)
            .withColumn("timestamp", F.coalesce(F.col("timestamp"), run_time))
            .withColumn("log_date", utc_date(F.col("timestamp"))))


def level_counts(logs: DataFrame) -> DataFrame:
    """Per UTC date and normalized level: documents and distinct users."""
    return (logs.where(F.col("timestamp").isNotNull())
            .groupBy(utc_date(F.col("timestamp")).alias("log_date"),
                     normalize_level(F.col("level")).alias("level"))
            .agg(F.count(F.lit(1)).alias("n_logs"), F.countDistinct("user_id").alias("n_users")))


def search_logs(logs: DataFrame, term: str, level=None, time_from=None,
                time_to=None) -> DataFrame:
    """Log documents whose message has ``term`` as a whole word, with optional filters."""
    df = logs.select(*LOG_COLUMNS)
    if level is not None:
        df = df.where(normalize_level(F.col("level")) == normalize_level(F.lit(level)))
    if time_from is not None:
        df = df.where(F.col("timestamp") >= time_from)
    if time_to is not None:
        df = df.where(F.col("timestamp") <= time_to)
    return search_text(df, "message", term)


def error_logs(logs: DataFrame) -> DataFrame:
    return logs.where(normalize_level(F.col("level")) == F.lit("ERROR"))


def top_error_users(logs: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most error logs (level trimmed and upper-cased equals ERROR)."""
    return (error_logs(logs).where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_errors"), F.min("timestamp").alias("first_error"),
                 F.max("timestamp").alias("last_error"))
            .orderBy(F.col("n_errors").desc(), F.col("user_id").asc())
            .limit(k))


def repeated_logs(logs: DataFrame) -> DataFrame:
    """Groups of two or more documents with equal user, time, level and message.

    A 64-bit hash of the four fields finds candidate groups first, so only
    candidates, not every message, are shuffled for the exact comparison.
    """
    fields = ["user_id", "timestamp", "level", "message"]
    hashed = logs.select("doc_id", *fields).withColumn(
        "_h", F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in fields]))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_h")
    return (hashed.join(repeated, "_h", "left_semi")
            .groupBy(*fields)
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min("doc_id").alias("first_doc_id"))
            .where("n_copies >= 2")
            .select(*fields, "n_copies", "first_doc_id"))


def log_patterns(logs: DataFrame) -> DataFrame:
    """Per message pattern (see ``functions.text.message_pattern``): volume, errors, users, time span.

    Messages that differ only in numbers, spacing or Unicode form share a pattern. NULL
    messages are a pattern of their own.
    """
    is_error = normalize_level(F.col("level")) == F.lit("ERROR")
    return (logs.select(message_pattern(F.col("message")).alias("pattern"), "user_id", "timestamp",
                        is_error.alias("is_error"))
            .groupBy("pattern")
            .agg(F.count(F.lit(1)).alias("n_logs"), F.count_if("is_error").alias("n_errors"),
                 F.countDistinct("user_id").alias("n_users"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


LOG_PATTERNS_SQL = """
SELECT trim(regexp_replace(regexp_replace(nfc_normalize(message), '[0-9]+', '#', 'g'),
         '[\\s\\x0B\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+',
         ' ', 'g')) AS pattern,
       COUNT(*) AS n_logs,
       COUNT(*) FILTER (WHERE upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) = 'ERROR') AS n_errors,
       COUNT(DISTINCT user_id) AS n_users, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM app_logs GROUP BY 1
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS log_date,
       upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) AS level,
       COUNT(*) AS n_logs, COUNT(DISTINCT user_id) AS n_users
FROM app_logs WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

TOP_ERROR_USERS_SQL = """
SELECT user_id, COUNT(*) AS n_errors, MIN("timestamp") AS first_error, MAX("timestamp") AS last_error
FROM app_logs
WHERE upper(regexp_replace(level, '^\\s+|\\s+$', '', 'g')) = 'ERROR' AND user_id IS NOT NULL
GROUP BY user_id ORDER BY n_errors DESC, user_id LIMIT 10
"""

REPEATED_LOGS_SQL = """
SELECT user_id, "timestamp", level, message, COUNT(*) AS n_copies, MIN(doc_id) AS first_doc_id
FROM app_logs GROUP BY user_id, "timestamp", level, message HAVING COUNT(*) >= 2
"""

SEARCH_LOGS_SQL = """
SELECT doc_id, user_id, "timestamp", level, message FROM app_logs
WHERE list_contains(regexp_extract_all(lower(nfc_normalize(message)), '[\\p{L}\\p{M}\\p{N}]+'), 'fallo')
"""

INGEST_LOGS_SQL = """
SELECT doc_id, user_id, COALESCE("timestamp", TIMESTAMPTZ '2024-07-01 00:00:00+00') AS "timestamp",
       level, message,
       CAST(timezone('UTC', COALESCE("timestamp", TIMESTAMPTZ '2024-07-01 00:00:00+00')) AS DATE) AS log_date
FROM app_logs
"""
