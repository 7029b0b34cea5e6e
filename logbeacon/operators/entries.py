"""Live-view entries: lenient parsing of topic messages for the dashboard.

The dashboard accepts more producer shapes than the log tables do: camelCase
aliases, epoch-millisecond times and missing fields with defaults.  The body
must be strict JSON (double quotes only, no NaN) and one object.  It is
parsed once, into only the fields read here; the integer candidates and the
time are kept as VARIANT values so that their JSON type can be tested
(``503`` is a number, ``"503"`` is text).  Everything stays a built-in
expression, so a streaming query can use the same parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.categories import log_level
from logbeacon.functions.timeparse import iso_timestamp
from logbeacon.sources.messages import one_object, only_object, parsed_once

ENTRY_SOURCE = "kafka-consumer"
DEFAULT_STATUS = 200

ENTRY_COLUMNS = [
    "msg_offset", "timestamp", "source", "ip", "method", "endpoint",
    "status", "response_time", "user_id", "session_id",
]
DISPLAY_COLUMNS = ENTRY_COLUMNS + ["level", "message", "id"]

# Words in a message text that mark an entry as alarming (case-sensitive).
ALARM_WORDS = ("anomaly", "timeout", "error")

# Fields the dashboard reads.  Integer candidates and the time stay JSON
# values (VARIANT) so that their JSON type can be tested; text fields are
# read as text.
ENTRY_BODY_SCHEMA = (
    "struct<timestamp: variant, status_code: variant, status: variant, response_time: variant, "
    "responseTime: variant, ip: string, method: string, endpoint: string, user_id: string, userId: string, "
    "session_id: string, sessionId: string>"
)
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}


def _json_int(value: Column) -> Column:
    """The value when it is a JSON integer within 32 bits, else NULL."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "int"))


def _non_empty(c: Column) -> Column:
    return F.when(c != "", c)


def _event_time(value: Column, fallback: Column) -> Column:
    """ISO-8601 text, or a JSON number of epoch milliseconds, else the fallback."""
    kind = F.schema_of_variant(value)
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | (kind == "FLOAT") | kind.startswith("DECIMAL")
    millis = F.try_variant_get(value, "$", "decimal(38,6)")
    from_millis = F.timestamp_micros(F.try_multiply(millis, F.lit(1000)).try_cast("bigint"))
    from_text = iso_timestamp(F.try_variant_get(value, "$", "string"))
    parsed = F.when(kind == "STRING", from_text).when(is_number, from_millis)
    return F.coalesce(parsed, fallback)


def normalize_entries(messages: DataFrame) -> DataFrame:
    """Live-view entries of every message whose body is one strict JSON object.

    status: the first of status_code, status that is a JSON integer, else
    200.  response_time: response_time, else responseTime (0 is kept).
    user_id / session_id also accept userId / sessionId; empty text is
    missing.  The time falls back to the broker time.  The body is parsed
    once, into only the fields read here.
    """
    parsed = parsed_once(messages, ("msg_offset", "broker_ts"), one_object("msg_value", ENTRY_BODY_SCHEMA, STRICT_JSON))
    objects = parsed.withColumn("body", only_object(F.col("body"))).where(F.col("body").isNotNull())
    b = F.col("body")
    return objects.select(
        "msg_offset",
        _event_time(b["timestamp"], F.col("broker_ts")).alias("timestamp"),
        F.lit(ENTRY_SOURCE).alias("source"),
        b["ip"].alias("ip"),
        b["method"].alias("method"),
        b["endpoint"].alias("endpoint"),
        F.coalesce(_json_int(b["status_code"]), _json_int(b["status"]), F.lit(DEFAULT_STATUS)).alias("status"),
        F.coalesce(_json_int(b["response_time"]), _json_int(b["responseTime"])).alias("response_time"),
        F.coalesce(_non_empty(b["user_id"]), _non_empty(b["userId"])).alias("user_id"),
        F.coalesce(_non_empty(b["session_id"]), _non_empty(b["sessionId"])).alias("session_id"),
    )


def display_entries(entries: DataFrame) -> DataFrame:
    """Add the level, the one-line message text and a unique entry id.

    The message reads ``<method> <endpoint> -> <status> <latency>ms`` with GET
    and / standing in for a missing method or path.  The id is the session
    (empty when missing), a dash and the message offset, which is unique.
    """
    method = F.coalesce(_non_empty(F.col("method")), F.lit("GET"))
    endpoint = F.coalesce(_non_empty(F.col("endpoint")), F.lit("/"))
    latency = F.coalesce(F.col("response_time").cast("string"), F.lit(""))
    message = F.concat(method, F.lit(" "), endpoint, F.lit(" -> "), F.col("status").cast("string"), F.lit(" "), latency, F.lit("ms"))
    entry_id = F.concat(F.coalesce(F.col("session_id"), F.lit("")), F.lit("-"), F.col("msg_offset").cast("string"))
    return entries.withColumns({"level": log_level("status"), "message": message, "id": entry_id})


def oldest_first(entries: DataFrame, n: int) -> DataFrame:
    return entries.orderBy(F.asc("timestamp"), F.asc("msg_offset")).limit(n)


def filter_logs(
    entries: DataFrame,
    level: str | None = None,
    source: str | None = None,
    endpoint: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """The oldest ``limit`` entries matching every filter that is set."""
    cond = F.lit(True)
    if level is not None:
        cond = cond & (F.col("level") == level.upper())
    if source is not None:
        cond = cond & (F.col("source") == source)
    if endpoint is not None:
        cond = cond & (F.col("endpoint") == endpoint)
    return oldest_first(entries.where(cond), limit)


def anomaly_feed(entries: DataFrame, limit: int = 50) -> DataFrame:
    """The oldest entries that look anomalous: server errors, slow responses, alarm words."""
    cond = (F.col("level") == "ERROR") | (F.col("response_time") > 1000)
    for word in ALARM_WORDS:
        cond = cond | F.col("message").contains(word)
    return oldest_first(entries.where(F.coalesce(cond, F.lit(False))), limit)


def recent_logs(entries: DataFrame, n: int = 1000) -> DataFrame:
    """The dashboard buffer: the n latest entries, newest first."""
    return entries.orderBy(F.desc("timestamp"), F.desc("msg_offset")).limit(n)
