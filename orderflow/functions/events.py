"""Encoding user events as JSON messages and decoding raw topic records.

A record is a valid event when its value is non-NULL, valid UTF-8 and, as a whole,
one JSON object in which ``user_id`` is absent, null or an integer (no fraction or
exponent), ``event_type`` and ``message`` are absent, null or strings, and
``timestamp`` is absent, null or a number (epoch seconds). Other fields are kept
in the ``payload`` variant. Everything here is a Spark built-in expression, so a
batch table and a stream decode the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.timeutil import epoch_seconds



def _field_kind(payload: Column, field: str) -> Column:
    """Type name of a top-level field: NULL when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.variant_get(payload, f"$.{field}", "variant"))


def _get(payload: Column, field: str, type_name: str) -> Column:
    return F.try_variant_get(payload, f"$.{field}", type_name)


# A backslash escape inside a JSON string, and a string literal once escapes are gone.
# (Simple character-class loops: Java's regex engine recurses on each repeat of
# an alternation, which overflows the stack on long messages.)
_ESCAPE = r"(?s)\\."
_PLAIN_STRING = r'"[^"]*"'


def _one_object(text: Column) -> Column:
    """True when the text's first object closes at its last bracket.

    Spark's JSON parsers stop after the first complete value and ignore what
    follows, so '{"a": 1} {"a": 2}' would parse. With string literals removed
    and only brackets kept, one object is a sequence whose nesting depth first
    returns to zero at its last bracket. Flat objects ('{}') skip the scan.
    """
    no_strings = F.regexp_replace(F.regexp_replace(text, _ESCAPE, ""), _PLAIN_STRING, "")
    brackets = F.regexp_replace(no_strings, r"[^\[\]{}]", "")
    depth_scan = F.aggregate(
        F.split(brackets, ""),
        F.struct(F.lit(0).alias("d"), F.lit(-1).alias("closed"), F.lit(0).alias("i")),
        lambda acc, c: F.struct(
            (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)).alias("d"),
            F.when((acc["closed"] < 0)
                   & (acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1) == 0),
                   acc["i"] + 1).otherwise(acc["closed"]).alias("closed"),
            (acc["i"] + 1).alias("i")),
        lambda acc: acc["closed"])
    return (brackets == F.lit("{}")) | (depth_scan == F.length(brackets))


def _validity_checks(text: Column, payload: Column) -> dict[str, Column]:
    """The validity rules as separate tests, in the order a reject reason reports them.

    Each field's JSON type is read once (``coalesce`` to 'ABSENT' folds the
    missing case into the same test).
    """
    def kind(field: str) -> Column:
        return F.coalesce(_field_kind(payload, field), F.lit("ABSENT"))

    optional = "ABSENT|VOID"
    return {
        "null_value": F.col("value").isNotNull(),
        "invalid_utf8": F.is_valid_utf8(text),
        "not_json": payload.isNotNull(),
        # The parser stops after the first complete value, so the text must also
        # open with '{' and close with the bracket that ends that first object.
        "not_object": text.rlike(r"^[ \t\r\n]*\{") & text.rlike(r"\}[ \t\r\n]*$")
        & _one_object(text),
        "bad_user_id": kind("user_id").rlike(rf"^({optional}|TINYINT|SMALLINT|INT|BIGINT)$"),
        "bad_event_type": kind("event_type").rlike(rf"^({optional}|STRING)$"),
        "bad_message": kind("message").rlike(rf"^({optional}|STRING)$"),
        "bad_timestamp": kind("timestamp").rlike(
            rf"^({optional}|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"),
    }


def _parsed(records: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    return (records.withColumn("_text", text)
            .withColumn("payload", F.when(F.is_valid_utf8(F.col("_text")),
                                          F.try_parse_json(F.col("_text")))))


def _is_valid(checks: dict[str, Column]) -> Column:
    out = None
    for test in checks.values():
        out = test if out is None else out & test
    return F.coalesce(out, F.lit(False))


def _reason(checks: dict[str, Column]) -> Column:
    out = None
    for name, test in checks.items():
        out = F.when(~test, F.lit(name)) if out is None else out.when(~test, F.lit(name))
    return out


def _event_fields(payload: Column) -> list[Column]:
    seconds_exact = _get(payload, "timestamp", "decimal(38,6)")
    # Microseconds since 1970 must fit a bigint; what lies beyond has no event time.
    storable = F.abs(seconds_exact) < F.lit(9_223_372_036_854)
    return [
        _get(payload, "user_id", "bigint").alias("user_id"),
        _get(payload, "event_type", "string").alias("event_type"),
        _get(payload, "message", "string").alias("message"),
        _get(payload, "timestamp", "double").alias("event_seconds"),
        F.when(storable, F.timestamp_micros(
            (seconds_exact.cast("decimal(19,6)") * F.lit(1_000_000)).cast("bigint"))).alias("event_time"),
    ]


def decode_records(records: DataFrame) -> DataFrame:
    """Classify every topic record and decode the valid ones (one pass, no shuffle).

    Adds ``valid``, ``reason`` (NULL when valid; only worked out for rejects),
    ``user_id``, ``event_type``, ``message``, ``event_seconds``, ``event_time``
    (all NULL for rejects), ``broker_time`` and ``payload``.
    """
    df = _parsed(records)
    checks = _validity_checks(F.col("_text"), F.col("payload"))
    df = df.withColumn("valid", _is_valid(checks))
    fields = [F.when(F.col("valid"), c) for c in _event_fields(F.col("payload"))]
    names = ["user_id", "event_type", "message", "event_seconds", "event_time"]
    return df.select(
        *[c for c in records.columns], "payload", "valid",
        F.when(~F.col("valid"), _reason(checks)).alias("reason"),
        *[f.alias(n) for f, n in zip(fields, names)],
        F.col("timestamp").alias("broker_time"))


EVENT_COLUMNS = ["partition", "offset", "user_id", "event_type", "message",
                 "event_seconds", "event_time", "broker_time", "payload"]

REJECT_COLUMNS = ["partition", "offset", "broker_time", "value", "reason"]


def checked_records(records: DataFrame) -> DataFrame:
    """The raw records with what checking them found: ``payload`` if valid, otherwise ``reason``.

    ``valid_records`` and ``rejected_records`` take these like raw records and don't check them
    again, so who needs both keeps the result and has every record parsed once.
    """
    df = _parsed(records)
    checks = _validity_checks(F.col("_text"), F.col("payload"))
    return df.withColumn("_valid", _is_valid(checks)).select(
        *records.columns, F.when(F.col("_valid"), F.col("payload")).alias("payload"),
        F.when(~F.col("_valid"), _reason(checks)).alias("reason"), "_valid")


def valid_records(records: DataFrame) -> DataFrame:
    """The raw records that are valid events, with their parsed ``payload``.

    Each record yields its payload once when valid and nothing otherwise, as a
    generator rather than a filter: Catalyst pushes filters down through a
    repartition into the scan, which would put the decode (and any later filter
    on decoded fields, such as a message search) back into the few scan tasks
    of a small topic. Columns computed from a generator's output stay above it.
    The validity test runs once; callers read fields from ``payload`` with
    ``event_fields``.
    """
    if "_valid" in records.columns:
        return records.where("_valid").drop("reason", "_valid")
    df = _parsed(records)
    valid = _is_valid(_validity_checks(F.col("_text"), F.col("payload")))
    return df.select(*records.columns,
                     F.explode(F.when(valid, F.array(F.col("payload")))).alias("payload"))


def event_fields(payload: Column | None = None) -> list[Column]:
    """user_id, event_type, message, event_seconds and event_time read from a valid payload."""
    return _event_fields(F.col("payload") if payload is None else payload)


def valid_events(records: DataFrame) -> DataFrame:
    """Typed events of the valid records, retries included."""
    return valid_records(records).select(
        "partition", "offset", *_event_fields(F.col("payload")),
        F.col("timestamp").alias("broker_time"), "payload")


def rejected_records(records: DataFrame) -> DataFrame:
    """The records that are not valid events, with their raw bytes and a reason."""
    if "_valid" in records.columns:
        return records.where("NOT _valid").select(
            "partition", "offset", F.col("timestamp").alias("broker_time"), "value", "reason")
    df = _parsed(records)
    checks = _validity_checks(F.col("_text"), F.col("payload"))
    reason = F.explode(F.when(~_is_valid(checks), F.array(_reason(checks)))).alias("reason")
    return df.select("partition", "offset", F.col("timestamp").alias("broker_time"), "value",
                     reason)


# A whole number as it is written in decimal.
_DECIMAL = r"^(0|-?[1-9][0-9]*)$"


def named_users(records: DataFrame) -> DataFrame:
    """The records as they are, with the users they name: ``key_user`` and ``value_user``.

    A key names a user by its id in decimal. A value does if it is one JSON object whose user_id
    is an integer or such a text, even if the record is no valid event for other reasons.
    """
    df = _parsed(records)
    checks = _validity_checks(F.col("_text"), F.col("payload"))
    is_object = _is_valid({name: checks[name] for name in ("null_value", "invalid_utf8", "not_json", "not_object")})
    whole = F.coalesce(_field_kind(F.col("payload"), "user_id"), F.lit("ABSENT")).rlike("INT$|^STRING$")
    number = lambda text: F.when(text.rlike(_DECIMAL), text.try_cast("bigint"))
    return df.select(*records.columns, number(F.col("key").cast("string")).alias("key_user"),
                     F.when(is_object & whole, number(_get(F.col("payload"), "user_id", "string"))).alias("value_user"))


def encode_event(user_id: Column, event_type: Column, message: Column,
                 event_time: Column) -> Column:
    """One JSON message with exactly the four event fields; NULLs are written as null.

    The time goes out as exact Unix seconds with six decimals.
    """
    body = F.struct(
        user_id.cast("bigint").alias("user_id"),
        event_type.cast("string").alias("event_type"),
        message.cast("string").alias("message"),
        epoch_seconds(event_time).alias("timestamp"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})
