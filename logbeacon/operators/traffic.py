"""Traffic shape: how late rows land, and what each client session did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WATERMARK_DELAY = dt.timedelta(minutes=2)
SESSION_GAP = dt.timedelta(minutes=30)
SUMMARY_BUCKET = dt.timedelta(minutes=1)


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def late_arrival_profile(logs: DataFrame, delay: dt.timedelta = WATERMARK_DELAY, accuracy: int = 10000) -> DataFrame:
    """Landing delay (ingested_at - timestamp) per UTC event date.

    ``late_rows`` are rows landing more than ``delay`` after their event
    time, the rows a watermark of that delay would drop from a closed
    window.  Delay quantiles come from a bounded sketch per day.
    """
    rows = logs.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("date"), _seconds_between("ingested_at", "timestamp").alias("delay_s")
    )
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    per_day = rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay_s") > delay.total_seconds()).alias("late_rows"),
        q.alias("q"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return per_day.select(
        "date",
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_share"),
        F.col("q")[0].alias("p50_delay_s"),
        F.col("q")[1].alias("p95_delay_s"),
        F.col("q")[2].alias("p99_delay_s"),
        "max_delay_s",
    )


def session_summary(logs: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per client session: requests, errors, first and last request, duration.

    A session of one ``session_id`` ends where two consecutive requests are
    at least ``gap`` apart.  Rows are first summed per session and one-minute
    bucket; since a bucket is shorter than the gap, no session can end
    inside one, so comparing a bucket's first time with the previous
    bucket's last time finds every break exactly.  The window function then
    runs over buckets, not requests, so even a session holding a large share
    of all traffic costs at most one row per minute.  Rows are counted as they
    landed; pass ``distinct_request_logs`` output to leave out loader replays.
    """
    bucket_s = int(min(gap, SUMMARY_BUCKET).total_seconds())
    if gap <= dt.timedelta(seconds=bucket_s):
        bucket_s = max(1, int(gap.total_seconds()) - 1)
    timed = logs.where(F.col("timestamp").isNotNull() & F.col("session_id").isNotNull())
    buckets = timed.groupBy(
        "session_id", F.window("timestamp", f"{bucket_s} seconds").start.alias("bucket")
    ).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.max("user_id").alias("user_id"),
    )
    order = Window.partitionBy("session_id").orderBy("bucket")
    gap_s = gap.total_seconds()
    previous_last = F.lag("last_ts").over(order)
    starts = buckets.withColumn(
        "starts",
        F.when(previous_last.isNull(), 1)
        .when((F.unix_micros("first_ts") - F.unix_micros(previous_last)) >= F.lit(int(gap_s * 1_000_000)), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn("session_no", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("session_id", "session_no").agg(
        F.min("first_ts").alias("first_request"),
        F.max("last_ts").alias("last_request"),
        F.sum("requests").alias("requests"),
        F.sum("errors").alias("errors"),
        F.max("user_id").alias("user_id"),
    )
    return sessions.select(
        "session_id",
        "user_id",
        "first_request",
        "last_request",
        _seconds_between("last_request", "first_request").alias("duration_s"),
        "requests",
        "errors",
    )


# Path segments that identify one object rather than a route: all digits,
# or 8 and more hex digits.  Each becomes "{id}".
ID_SEGMENT = r"/(?:[0-9]+|[0-9a-fA-F]{8,})(?=/|$)"


def endpoint_template(endpoint):
    """The route of a request path, with id segments folded into ``{id}``."""
    return F.regexp_replace(endpoint, ID_SEGMENT, "/{id}")


def endpoint_template_report(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Requests, errors, mean and approximate p95 latency, and distinct paths per route.

    Paths are compared exactly apart from id folding, so case, blanks and
    slashes still separate routes; NULL is a route of its own.  The number
    of distinct paths is a HyperLogLog++ estimate: an exact distinct count
    in the same aggregate would make Spark keep a percentile sketch per
    (route, path) pair, and busy routes have millions of item paths.
    """
    rows = logs.where(F.col("timestamp").isNotNull()).withColumn("template", endpoint_template(F.col("endpoint")))
    return rows.groupBy("template").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.avg("response_time").alias("avg_response_time"),
        F.percentile_approx("response_time", 0.95, accuracy).alias("p95_response_time"),
        F.approx_count_distinct("endpoint", 0.02).alias("distinct_paths"),
    )


# User-agent families, tested in this order (case-insensitive): self-declared
# crawlers, scripted HTTP clients, browsers; anything else is "other" and a
# missing or blank agent is "missing".
AGENT_FAMILIES = (
    ("crawler", r"(?i)bot|crawler|spider|slurp"),
    ("script", r"(?i)python|curl|wget|httpclient|okhttp|java/|go-http|-sync/"),
    ("browser", r"(?i)mozilla|browser|safari|chrome|firefox"),
)


def agent_family(user_agent):
    text = F.trim(user_agent)
    expr = F.when(user_agent.isNull() | (text == ""), "missing")
    for family, pattern in AGENT_FAMILIES:
        expr = expr.when(user_agent.rlike(pattern), family)
    return expr.otherwise("other")


def crawler_share(logs: DataFrame) -> DataFrame:
    """Traffic, errors, latency and distinct clients per user-agent family, with each family's share.

    The share's denominator is a window over the aggregated families, at
    most five rows, so it never gathers request rows in one task.
    """
    rows = logs.where(F.col("timestamp").isNotNull()).withColumn("family", agent_family(F.col("user_agent")))
    per_family = rows.groupBy("family").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.avg("response_time").alias("avg_response_time"),
        F.count_distinct("ip").alias("distinct_ips"),
    )
    everything = Window.partitionBy(F.lit(1))
    return per_family.select(
        "family",
        "requests",
        (F.col("requests") / F.sum("requests").over(everything)).alias("request_share"),
        "errors",
        (F.col("errors") / F.col("requests")).alias("error_rate"),
        "avg_response_time",
        "distinct_ips",
    )
