"""Event-time window metrics and alerts per endpoint and IP class.

Windows are tumbling or sliding UTC intervals aligned to the epoch, so a one
minute window covers one whole clock minute.  Every function works on batch
and (with a watermark upstream) streaming DataFrames; the sliding variant
pre-aggregates per slide before fanning rows out to the windows they fall in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.categories import ip_class
from logbeacon.functions.timeframes import interval_seconds

# Window alert thresholds: more than 1000 requests, error share above 0.1,
# mean latency above 2000 ms; every test is strict.
SPIKE_REQUESTS = 1000
HIGH_ERROR_RATE = 0.1
SLOW_RESPONSE_MS = 2000

ALERT_COLUMNS = [
    "window_start",
    "window_end",
    "endpoint",
    "ip_class",
    "request_count",
    "error_count",
    "unique_ips",
    "avg_response_time",
    "error_rate",
    "is_traffic_spike",
    "is_high_error_rate",
    "is_slow_response",
    "anomaly_type",
]


def _distinct_ips(exact: bool, rsd: float) -> Column:
    if exact:
        return F.count_distinct("ip")
    return F.approx_count_distinct("ip", rsd)


def windowed_metrics(
    logs: DataFrame,
    window: str = "1 minute",
    exact: bool = True,
    rsd: float = 0.05,
) -> DataFrame:
    """Traffic, latency, errors and distinct addresses per window, endpoint and IP class.

    Rows without an event time are skipped.  ``exact=False`` estimates
    ``unique_ips`` with HyperLogLog++ (relative standard deviation ``rsd``),
    which streaming queries need because they cannot count distinct values.
    The exact count is planned as an aggregate on (group, ip) followed by one
    on the group, so a hot address collapses to one row per window before the
    second shuffle.
    """
    ip_cls = ip_class("ip") if "ip_class" not in logs.columns else F.col("ip_class")
    grouped = logs.where(F.col("timestamp").isNotNull()).groupBy(
        F.window("timestamp", window).alias("window"),
        F.col("endpoint"),
        ip_cls.alias("ip_class"),
    )
    metrics = grouped.agg(
        F.count(F.lit(1)).alias("request_count"),
        F.avg("response_time").alias("avg_response_time"),
        F.count_if(F.col("status_code") >= 400).alias("error_count"),
        _distinct_ips(exact, rsd).alias("unique_ips"),
    )
    return _named_window(metrics)


def _named_window(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "endpoint",
        "ip_class",
        "request_count",
        "avg_response_time",
        "error_count",
        "unique_ips",
        (F.col("error_count") / F.col("request_count")).alias("error_rate"),
    )


def streamed_window_metrics(logs: DataFrame, window: str = "1 minute") -> DataFrame:
    """The same metrics, exact, for a stream with a watermark.

    A stream cannot count distinct values, so rows are summed per window,
    group and address first, and these sums per window and group.  The load of
    a busy endpoint is thereby spread over its addresses.
    """
    ip_cls = ip_class("ip") if "ip_class" not in logs.columns else F.col("ip_class")
    per_address = logs.where(F.col("timestamp").isNotNull()).groupBy(
        F.window("timestamp", window).alias("part"), "endpoint", ip_cls.alias("ip_class"), "ip"
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("response_time").alias("latency"),
        F.count("response_time").alias("with_latency"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
    )
    metrics = per_address.groupBy(F.window(F.window_time("part"), window).alias("window"), "endpoint", "ip_class").agg(
        F.sum("requests").alias("request_count"),
        F.try_divide(F.sum("latency"), F.sum("with_latency")).alias("avg_response_time"),
        F.sum("errors").alias("error_count"),
        F.count("ip").alias("unique_ips"),
    )
    return _named_window(metrics)


def window_anomalies(
    metrics: DataFrame,
    spike_requests: int = SPIKE_REQUESTS,
    high_error_rate: float = HIGH_ERROR_RATE,
    slow_response_ms: float = SLOW_RESPONSE_MS,
) -> DataFrame:
    """Flag windows and keep those with at least one flag.

    The type is the first true flag in the order traffic spike, high error
    rate, slow response.  There is no minimum count: one failed request in a
    quiet window is an alert.
    """
    flagged = metrics.withColumns(
        {
            "is_traffic_spike": F.col("request_count") > spike_requests,
            "is_high_error_rate": F.col("error_rate") > high_error_rate,
            "is_slow_response": F.col("avg_response_time") > slow_response_ms,
        }
    ).withColumn(
        "anomaly_type",
        F.when(F.col("is_traffic_spike"), "TRAFFIC_SPIKE")
        .when(F.col("is_high_error_rate"), "HIGH_ERROR_RATE")
        .when(F.col("is_slow_response"), "SLOW_RESPONSE"),
    )
    return flagged.where(F.col("anomaly_type").isNotNull()).select(*ALERT_COLUMNS)


def relative_traffic_spikes(metrics: DataFrame, factor: float = 3.0) -> DataFrame:
    """Windows whose request count exceeds ``factor`` times the mean over all windows.

    The mean is a scalar subquery: Spark computes it once as a one-row
    aggregate (partial sums per task) and compares each group to it, so no
    window function funnels all groups into one task and no join is needed.
    """
    mean_count = metrics.select(F.avg("request_count")).scalar()
    return metrics.where(F.col("request_count") > F.lit(factor) * mean_count).select(
        "window_start", "endpoint", "ip_class", "request_count", "avg_response_time"
    )


def sliding_endpoint_metrics(
    logs: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Requests, errors and latency per endpoint over sliding windows.

    Each row belongs to every window ``[start, start + length)`` that holds
    it, with starts on multiples of ``slide``.  Rows are first summed per
    slide-sized bucket and endpoint; only those partial sums are fanned out to
    the ``length / slide`` windows covering a bucket, so the expansion costs
    buckets, not rows.
    """
    length_s, slide_s = interval_seconds(length), interval_seconds(slide)
    timed = logs.where(F.col("timestamp").isNotNull())
    if length_s % slide_s:
        direct = timed.groupBy(F.window("timestamp", length, slide).alias("w"), F.col("endpoint")).agg(
            F.count(F.lit(1)).alias("request_count"),
            F.count_if(F.col("status_code") >= 400).alias("error_count"),
            F.avg("response_time").alias("avg_response_time"),
        )
        return direct.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "endpoint",
            "request_count",
            "error_count",
            "avg_response_time",
            (F.col("error_count") / F.col("request_count")).alias("error_rate"),
        )
    per_slide = timed.groupBy(
        F.window("timestamp", slide).start.alias("bucket"), F.col("endpoint")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.sum("response_time").alias("latency_sum"),
        F.count("response_time").alias("latency_n"),
    )
    steps = length_s // slide_s
    fanned = per_slide.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1)))).withColumn(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("bucket") - F.col("step") * F.lit(slide_s)),
    )
    sums = fanned.groupBy("window_start", "endpoint").agg(
        F.sum("n").alias("request_count"),
        F.sum("errors").alias("error_count"),
        F.sum("latency_sum").alias("latency_sum"),
        F.sum("latency_n").alias("latency_n"),
    )
    return sums.select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(length_s)).alias("window_end"),
        "endpoint",
        "request_count",
        "error_count",
        F.try_divide(F.col("latency_sum"), F.col("latency_n")).alias("avg_response_time"),
        (F.col("error_count") / F.col("request_count")).alias("error_rate"),
    )
