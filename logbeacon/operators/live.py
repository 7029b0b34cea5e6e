"""Live dashboard measures over live-view entries.

"Error" here means a server error (status 500 and up), as the dashboard
counts it, and a missing latency counts as 0 in the rounded means.  A
missing session counts as one more distinct session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.arith import mean_half_up
from logbeacon.functions.timeframes import interval_seconds, to_instant

SERVER_ERROR = 500
LIVE_WINDOW = dt.timedelta(seconds=60)
UNKNOWN_ENDPOINT = "/unknown"

# Tile bands: error rate (percent) above 5 error, above 2 warning; latency
# (ms) above 200 warning; trend arrows up above 2 % and above 150 ms.
ERROR_RATE_BANDS = (2.0, 5.0)
LATENCY_WARNING_MS = 200
ERROR_TREND_UP = 2.0
LATENCY_TREND_UP_MS = 150


def _latency_or_zero() -> Column:
    return F.coalesce(F.col("response_time"), F.lit(0))


def live_metrics(entries: DataFrame, as_of=None, window: dt.timedelta = LIVE_WINDOW) -> DataFrame:
    """One-row snapshot at ``as_of``: last-minute measures plus running totals.

    One aggregate computes both parts; only the distinct session count needs
    an extra (expand) step, and partial aggregates combine before the shuffle.
    """
    t = to_instant(as_of)
    upto = entries.where(F.col("timestamp") <= F.lit(t))
    last = F.col("timestamp") > F.lit(t - window)
    snap = upto.agg(
        F.count_if(last).alias("n"),
        F.count_if(last & (F.col("status") >= SERVER_ERROR)).alias("n_errors"),
        F.sum(F.when(last, _latency_or_zero())).alias("latency_sum"),
        F.count_distinct(F.when(last, F.col("session_id"))).alias("sessions"),
        F.max(F.when(last & F.col("session_id").isNull(), 1).otherwise(0)).alias("null_session"),
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") >= SERVER_ERROR).alias("total_errors"),
    )
    n = F.col("n")
    seconds = window.total_seconds()
    return snap.select(
        (n / F.lit(seconds)).alias("events_per_sec"),
        F.when(n > 0, F.col("n_errors") * F.lit(100.0) / n).otherwise(F.lit(0.0)).alias("error_rate"),
        F.coalesce(mean_half_up(F.col("latency_sum"), n), F.lit(0).cast("bigint")).alias("avg_response_time"),
        (F.col("sessions") + F.col("null_session")).cast("bigint").alias("active_sessions"),
        "total_requests",
        "total_errors",
        (F.col("total_requests") * F.lit(0.001)).alias("data_processed"),
        F.lit(t).cast("timestamp").alias("last_update"),
    )


def server_errors_by_endpoint(entries: DataFrame) -> DataFrame:
    """Server errors and rounded mean latency per endpoint; no limit."""
    endpoint = F.coalesce(F.when(F.col("endpoint") != "", F.col("endpoint")), F.lit(UNKNOWN_ENDPOINT))
    per_endpoint = entries.where(F.col("status") >= SERVER_ERROR).groupBy(endpoint.alias("endpoint")).agg(
        F.count(F.lit(1)).alias("error_count"),
        F.sum(_latency_or_zero()).alias("latency_sum"),
    )
    return per_endpoint.select(
        "endpoint", "error_count", mean_half_up(F.col("latency_sum"), F.col("error_count")).alias("avg_response_time")
    )


def user_activity(entries: DataFrame, n: int = 10) -> DataFrame:
    """Sessions and page views of the first n users seen (by message offset)."""
    user = F.coalesce(F.col("user_id"), F.lit("anonymous"))
    session = F.coalesce(F.col("session_id"), F.lit("default"))
    per_user = entries.groupBy(user.alias("user_id")).agg(
        F.count_distinct(session).alias("sessions"),
        F.count(F.lit(1)).alias("page_views"),
        F.min("msg_offset").alias("first_seen"),
    )
    return per_user.orderBy("first_seen").limit(n).select("user_id", "sessions", "page_views")


def minute_sums(entries: DataFrame) -> DataFrame:
    """Requests, server errors and total latency per UTC minute; such sums can be added up later."""
    return entries.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("total_requests"),
        F.count_if(F.col("status") >= SERVER_ERROR).alias("errors"),
        F.sum(_latency_or_zero()).alias("latency_sum"),
    )


def minute_points(minutes: DataFrame, n: int = 10) -> DataFrame:
    """Chart points of the n latest minutes from their sums."""
    latest = minutes.orderBy(F.desc("minute")).limit(n).select(
        F.date_format("minute", "yyyy-MM-dd HH:mm").alias("hour"),
        "total_requests",
        "errors",
        mean_half_up(F.col("latency_sum"), F.col("total_requests")).alias("avg_response_time"),
    )
    return latest.orderBy("hour")


def minute_series(entries: DataFrame, n: int = 10) -> DataFrame:
    """Chart points of the n latest UTC minutes: requests, server errors, rounded latency."""
    return minute_points(minute_sums(entries), n)


def session_sums(entries: DataFrame, slide: str = "5 seconds") -> DataFrame:
    """Requests, errors and latency per slide bucket and session; such sums can be added up later."""
    return entries.groupBy(F.window("timestamp", slide).start.alias("bucket"), F.col("session_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") >= SERVER_ERROR).alias("errors"),
        F.sum(_latency_or_zero()).alias("latency_sum"),
    )


def in_windows(buckets: DataFrame, length: str = "60 seconds", slide: str = "5 seconds") -> DataFrame:
    """Each bucket's row once for every window that covers it, as ``window_start``."""
    length_s, slide_s = interval_seconds(length), interval_seconds(slide)
    if length_s % slide_s:
        raise ValueError("the window length must be a multiple of the slide")
    steps = F.explode(F.sequence(F.lit(0), F.lit(length_s // slide_s - 1)))
    start = F.timestamp_seconds(F.unix_seconds("bucket") - F.col("step") * F.lit(slide_s))
    return buckets.withColumn("step", steps).withColumn("window_start", start).drop("step")


def merged_live_metrics(fanned: DataFrame, length: str = "60 seconds") -> DataFrame:
    """The live measures of every window from its session sums."""
    per_window = fanned.groupBy("window_start").agg(
        F.sum("n").alias("requests"),
        F.sum("errors").alias("errors"),
        F.sum("latency_sum").alias("latency_sum"),
        F.count_distinct("session_id").alias("sessions"),
        F.max(F.when(F.col("session_id").isNull(), 1).otherwise(0)).alias("null_session"),
    )
    return live_window_measures(per_window, interval_seconds(length))


def sliding_live_metrics(entries: DataFrame, length: str = "60 seconds", slide: str = "5 seconds") -> DataFrame:
    """The live measures for every sliding window holding an entry (batch form).

    Entries are first reduced per slide bucket and session, then the partial
    counts are fanned out to the ``length / slide`` windows covering each
    bucket; distinct sessions are counted over the fanned-out session rows.
    """
    return merged_live_metrics(in_windows(session_sums(entries, slide), length, slide), length)


def live_window_measures(per_window: DataFrame, length_s: int) -> DataFrame:
    """Final measure columns from per-window sums (shared by batch and stream)."""
    requests = F.col("requests")
    return per_window.select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(length_s)).alias("window_end"),
        "requests",
        "errors",
        (requests / F.lit(float(length_s))).alias("events_per_sec"),
        (F.col("errors") * F.lit(100.0) / requests).alias("error_rate"),
        mean_half_up(F.col("latency_sum"), requests).alias("avg_response_time"),
        (F.col("sessions") + F.col("null_session")).cast("bigint").alias("active_sessions"),
    )


def metric_status(metrics: DataFrame) -> DataFrame:
    """Status bands and trend arrows for the error-rate and latency tiles."""
    warn, err = ERROR_RATE_BANDS
    rate, latency = F.col("error_rate"), F.col("avg_response_time")
    return metrics.select(
        "window_start",
        "error_rate",
        "avg_response_time",
        F.when(rate > err, "error").when(rate > warn, "warning").otherwise("success").alias("error_status"),
        F.when(rate > ERROR_TREND_UP, "up").otherwise("down").alias("error_trend"),
        F.when(latency > LATENCY_WARNING_MS, "warning").otherwise("success").alias("latency_status"),
        F.when(latency > LATENCY_TREND_UP_MS, "up").otherwise("down").alias("latency_trend"),
    )
