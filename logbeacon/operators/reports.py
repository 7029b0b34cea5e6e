"""Batch reports over stored log, scored and alert tables.

"Recent" traffic is every row from UTC midnight of the day before ``as_of``
up to ``as_of``.  The bounds are literals on ``timestamp`` (and on ``date``
when the table is partitioned by it), so the scan skips row groups and
partitions outside them.  Top-k reports break ties on the group key with
NULL last, which makes their output deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.arith import mean_half_up
from logbeacon.functions.timeframes import day_start, recent_since, to_instant
from logbeacon.functions.categories import ip_class
from logbeacon.operators.scoring import rule_scores
from logbeacon.operators.windows import HIGH_ERROR_RATE, SLOW_RESPONSE_MS, SPIKE_REQUESTS
from logbeacon.session import cut_lineage


def between_times(logs: DataFrame, start: dt.datetime, end: dt.datetime, start_inclusive: bool = True) -> DataFrame:
    """Rows with ``start <= timestamp <= end`` (``>`` when not inclusive).

    On a table partitioned by ``date`` the same bound is added on ``date`` so
    that whole partitions are pruned before any file is opened.
    """
    ts = F.col("timestamp")
    low = ts >= F.lit(start) if start_inclusive else ts > F.lit(start)
    cond = low & (ts <= F.lit(end))
    if "date" in logs.columns:
        cond = cond & (F.col("date") >= F.lit(start.date())) & (F.col("date") <= F.lit(end.date()))
    return logs.where(cond)


def time_range_filter(logs: DataFrame, as_of=None, since: str = "yesterday", span: dt.timedelta | None = None) -> DataFrame:
    """Rows in a range relative to ``as_of`` (always bounded above by it).

    ``since``: ``"yesterday"`` (UTC midnight of the day before), ``"today"``
    (UTC midnight of as_of's day), or ``"trailing"`` (the ``span`` before
    as_of, start excluded).
    """
    t = to_instant(as_of)
    if since == "yesterday":
        return between_times(logs, recent_since(t), t)
    if since == "today":
        return between_times(logs, day_start(t), t)
    if since == "trailing":
        if span is None:
            raise ValueError("a trailing range needs a span")
        return between_times(logs, t - span, t, start_inclusive=False)
    raise ValueError(f"unknown range start {since!r}")


def recent_logs_since_yesterday(logs: DataFrame, as_of=None) -> DataFrame:
    t = to_instant(as_of)
    return between_times(logs, recent_since(t), t)


def top_endpoints(logs: DataFrame, as_of=None, n: int = 10) -> DataFrame:
    """The n busiest endpoints among recent rows."""
    counts = recent_logs_since_yesterday(logs, as_of).groupBy("endpoint").agg(F.count(F.lit(1)).alias("request_count"))
    return counts.orderBy(F.desc("request_count"), F.asc_nulls_last("endpoint")).limit(n)


def errors_by_hour(logs: DataFrame, as_of=None) -> DataFrame:
    """Volume, errors and mean latency (2 decimals, half up) per date and hour, newest first."""
    recent = recent_logs_since_yesterday(logs, as_of)
    per_hour = recent.groupBy(F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status_code") >= 400).alias("error_count"),
        F.sum("response_time").alias("latency_sum"),
        F.count("response_time").alias("latency_n"),
    )
    return per_hour.select(
        "date",
        "hour",
        "total_requests",
        "error_count",
        mean_half_up(F.col("latency_sum"), F.col("latency_n"), 2).alias("avg_response_time"),
    ).orderBy(F.desc("date"), F.desc("hour"))


def user_stats(logs: DataFrame, as_of=None) -> DataFrame:
    """Distinct signed-in users, their sessions and their addresses, recently."""
    signed_in = recent_logs_since_yesterday(logs, as_of).where(F.col("user_id").isNotNull())
    return signed_in.agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("session_id").alias("unique_sessions"),
        F.count_distinct("ip").alias("unique_ips"),
    )


def _recent_scored(logs: DataFrame, as_of) -> DataFrame:
    recent = recent_logs_since_yesterday(logs, as_of)
    return recent if "anomaly_score" in recent.columns else rule_scores(recent)


def anomaly_class_summary(logs: DataFrame, as_of=None) -> DataFrame:
    """Recent scored rows relabelled ANOMALY / ERROR / NORMAL, largest class first."""
    scored = _recent_scored(logs, as_of)
    label = (
        F.when(F.col("is_anomaly"), "ANOMALY")
        .when(F.col("status_code") >= 400, "ERROR")
        .otherwise("NORMAL")
    )
    summary = scored.groupBy(label.alias("anomaly_type")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("anomaly_score").alias("avg_score"),
        F.count_distinct("endpoint").alias("affected_endpoints"),
    )
    return summary.orderBy(F.desc("count"), F.asc("anomaly_type"))


def confidence_summary(logs: DataFrame, as_of=None) -> DataFrame:
    """Predictions, mean score and flagged rows per confidence band, recently."""
    summary = _recent_scored(logs, as_of).groupBy("ml_confidence").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg("anomaly_score").alias("avg_score"),
        F.count_if(F.col("is_anomaly")).alias("anomalies_detected"),
    )
    return summary.orderBy(F.desc("predictions"), F.asc("ml_confidence"))


def anomalies_by_hour(logs: DataFrame, as_of=None) -> DataFrame:
    """Volume, mean score and flagged rows per UTC hour of day, days merged."""
    summary = _recent_scored(logs, as_of).groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.avg("anomaly_score").alias("avg_anomaly_score"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
    )
    return summary.orderBy("hour")


def anomaly_type_summary(alerts: DataFrame) -> DataFrame:
    """Per alert type: occurrences and unweighted means of the window measures."""
    summary = alerts.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.avg("request_count").alias("avg_requests"),
        F.avg("error_rate").alias("avg_error_rate"),
        F.avg("avg_response_time").alias("avg_response_time"),
    )
    return summary.orderBy(F.desc("occurrences"), F.asc("anomaly_type"))


def top_anomalous_endpoints(alerts: DataFrame, n: int = 10) -> DataFrame:
    """The n endpoint and alert-type pairs with the most alerts."""
    pairs = alerts.groupBy("endpoint", "anomaly_type").agg(F.count(F.lit(1)).alias("anomaly_count"))
    return pairs.orderBy(
        F.desc("anomaly_count"), F.asc_nulls_last("endpoint"), F.asc_nulls_last("anomaly_type")
    ).limit(n)


def error_endpoints_daily(logs: DataFrame, as_of=None) -> DataFrame:
    """Failed requests per endpoint since yesterday, largest first, no limit."""
    failed = recent_logs_since_yesterday(logs, as_of).where(F.col("status_code") >= 400)
    counts = failed.groupBy("endpoint").agg(F.count(F.lit(1)).alias("error_count"))
    return counts.orderBy(F.desc("error_count"), F.asc_nulls_last("endpoint"))


def temporal_patterns(logs: DataFrame, as_of=None) -> DataFrame:
    """Requests, mean latency and distinct addresses per hour of as_of's UTC day."""
    t = to_instant(as_of)
    today = between_times(logs, day_start(t), t)
    per_hour = today.groupBy(F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("response_time").alias("avg_response_time"),
        F.count_distinct("ip").alias("unique_visitors"),
    )
    return per_hour.orderBy("hour")


def daily_endpoint_health(
    logs: DataFrame,
    spike_requests: int = SPIKE_REQUESTS,
    high_error_rate: float = HIGH_ERROR_RATE,
    slow_response_ms: float = SLOW_RESPONSE_MS,
) -> DataFrame:
    """Daily volume, errors, latency mean and exact p95, and alert minutes per endpoint.

    One scan and one shuffle: the rows are aggregated under two grouping
    sets at once (the result is checkpointed, so this runs a job), (minute, endpoint, IP class) for the window alerts and
    (date, endpoint, latency) for the daily figures.  The exact 95th
    percentile (linear interpolation at ``0.95 * (n - 1)``) is then taken
    from the per-latency counts with ``percentile``'s frequency argument,
    so no group ever holds more than one entry per distinct latency value.
    Alert minutes are the distinct alerting minutes per (date, endpoint),
    joined null-safely onto the daily rows; both sides are aggregates.
    """
    ip_cls = ip_class("ip") if "ip_class" not in logs.columns else F.col("ip_class")
    timed = logs.where(F.col("timestamp").isNotNull()).select(
        F.to_date("timestamp").alias("date"),
        F.window("timestamp", "1 minute").start.alias("minute"),
        F.col("endpoint"),
        ip_cls.alias("ip_class"),
        F.col("response_time"),
        F.col("status_code"),
    )
    sets = timed.groupingSets(
        [["minute", "endpoint", "ip_class"], ["date", "endpoint", "response_time"]],
        "minute", "endpoint", "ip_class", "date", "response_time",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.count_if(F.col("status_code") >= 500).alias("server_errors"),
        F.sum("response_time").alias("latency_sum"),
        F.count("response_time").alias("latency_n"),
    )
    # Both branches below read this aggregate; written once to the shared
    # checkpoint folder, it is computed from a single scan (left as a plan,
    # Catalyst would prune each branch's grouping set into its own scan).
    sets = cut_lineage(sets)
    minute_gid = 0b00011  # date and response_time rolled up
    windows_ = sets.where(F.col("gid") == minute_gid)
    alerting = windows_.where(
        (F.col("n") > spike_requests)
        | (F.col("errors") / F.col("n") > high_error_rate)
        | F.coalesce(F.try_divide(F.col("latency_sum"), F.col("latency_n")) > slow_response_ms, F.lit(False))
    )
    minutes = alerting.groupBy(F.to_date("minute").alias("a_date"), F.col("endpoint").alias("a_endpoint")).agg(
        F.count_distinct("minute").alias("alert_minutes")
    )
    by_latency = sets.where(F.col("gid") != minute_gid)
    daily = by_latency.groupBy("date", "endpoint").agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("server_errors").alias("server_errors"),
        F.try_divide(F.sum("latency_sum"), F.sum("latency_n")).alias("avg_response_time"),
        F.percentile(F.col("response_time"), F.lit(0.95), F.col("n")).alias("p95_response_time"),
    )
    joined = daily.join(
        minutes,
        (daily["date"] == minutes["a_date"]) & daily["endpoint"].eqNullSafe(minutes["a_endpoint"]),
        "left",
    )
    return joined.select(
        "date",
        "endpoint",
        "requests",
        "errors",
        "server_errors",
        "avg_response_time",
        "p95_response_time",
        F.coalesce(F.col("alert_minutes"), F.lit(0)).cast("bigint").alias("alert_minutes"),
    )
