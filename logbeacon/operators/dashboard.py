"""Dashboard measures over a trailing range ending at ``as_of``.

A rate is the row count in ``(as_of - range, as_of]`` divided by the range in
seconds.  Bands are traffic lights: red from the upper bound, yellow from
the lower one, else green.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.timeframes import to_instant
from logbeacon.operators.reports import between_times
from logbeacon.operators.scoring import rule_scores

# Traffic-light bounds in events per second: (yellow from, red from).
LOG_VOLUME_BANDS = (100.0, 500.0)
ANOMALY_RATE_BANDS = (5.0, 20.0)

FIVE_MINUTES = dt.timedelta(minutes=5)


def trailing(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    t = to_instant(as_of)
    return between_times(logs, t - span, t, start_inclusive=False)


def band(rate: Column, bounds: tuple[float, float]) -> Column:
    yellow, red = bounds
    return F.when(rate >= red, "red").when(rate >= yellow, "yellow").otherwise("green")


def _scored(rows: DataFrame) -> DataFrame:
    return rows if "is_anomaly" in rows.columns else rule_scores(rows)


def log_volume_rate(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    seconds = span.total_seconds()
    counted = trailing(logs, as_of, span).agg(F.count(F.lit(1)).alias("requests"))
    rate = F.col("requests") / F.lit(seconds)
    return counted.select("requests", rate.alias("rate"), band(rate, LOG_VOLUME_BANDS).alias("band"))


def anomaly_rate(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    seconds = span.total_seconds()
    counted = _scored(trailing(logs, as_of, span)).agg(F.count_if(F.col("is_anomaly")).alias("anomalies"))
    rate = F.col("anomalies") / F.lit(seconds)
    return counted.select("anomalies", rate.alias("rate"), band(rate, ANOMALY_RATE_BANDS).alias("band"))


def latency_p95(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    """Exact 95th-percentile latency (linear interpolation) and its sample size."""
    return trailing(logs, as_of, span).agg(
        F.count("response_time").alias("n"),
        F.percentile("response_time", 0.95).alias("p95"),
    )


def latency_p95_approx(logs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p95 latency per endpoint over all history.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most n / accuracy), so a hot endpoint costs constant memory.
    """
    rows = logs.where(F.col("timestamp").isNotNull() & F.col("response_time").isNotNull())
    return rows.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("response_time", 0.95, accuracy).alias("p95"),
    )


def endpoint_volume_series(logs: DataFrame, as_of=None, span: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Requests and per-second rate per one-minute window and endpoint."""
    per_minute = trailing(logs, as_of, span).groupBy(
        F.window("timestamp", "1 minute").start.alias("window_start"), F.col("endpoint")
    ).agg(F.count(F.lit(1)).alias("requests"))
    return per_minute.select("window_start", "endpoint", "requests", (F.col("requests") / F.lit(60.0)).alias("rate"))


def endpoint_error_ratio(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    per_endpoint = trailing(logs, as_of, span).groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
    )
    return per_endpoint.withColumn("error_ratio", F.col("errors") / F.col("requests"))


def confidence_rate(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES) -> DataFrame:
    seconds = span.total_seconds()
    per_band = _scored(trailing(logs, as_of, span)).groupBy("ml_confidence").agg(
        F.count(F.lit(1)).alias("predictions")
    )
    return per_band.withColumn("rate", F.col("predictions") / F.lit(seconds))


def top_anomalous_ips(logs: DataFrame, as_of=None, span: dt.timedelta = FIVE_MINUTES, n: int = 10) -> DataFrame:
    seconds = span.total_seconds()
    flagged = _scored(trailing(logs, as_of, span)).where(F.col("is_anomaly"))
    per_ip = flagged.groupBy("ip").agg(F.count(F.lit(1)).alias("anomalies"))
    ranked = per_ip.withColumn("rate", F.col("anomalies") / F.lit(seconds))
    return ranked.orderBy(F.desc("rate"), F.asc_nulls_last("ip")).limit(n)
