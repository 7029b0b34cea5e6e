"""Trailing views at a busy moment, where they are not empty, and estimates against exact values."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logbeacon.operators import dashboard
from logbeacon.operators.windows import windowed_metrics
from logbeacon.plans import reports, sql
from logbeacon.sources.tables import request_logs

VIEWS = {
    "anomaly_rate": reports.run_anomaly_rate,
    "confidence_rate": reports.run_confidence_rate,
    "top_anomalous_ips": reports.run_top_anomalous_ips,
    "recent_anomalies": sql.run_recent_anomalies,
}


@pytest.fixture(scope="module")
def busy_moment(spark, sf_dir):
    """The end of the minute with the most server errors."""
    errors = request_logs(spark, sf_dir).where("status_code >= 500 AND year(timestamp) = 2026")
    minutes = errors.groupBy(F.date_trunc("minute", "timestamp").alias("m")).count()
    start = minutes.orderBy(F.desc("count"), "m").select(F.unix_seconds("m")).first()[0]
    return dt.datetime.fromtimestamp(start + 60, dt.timezone.utc)


def moved(text: str, by: dt.timedelta) -> str:
    """Reference SQL with all its moments moved."""
    return re.sub(r"TIMESTAMPTZ '([^']+)'", lambda m: f"TIMESTAMPTZ '{dt.datetime.fromisoformat(m[1]) + by}'", text)


@pytest.mark.parametrize(("index", "bands"), [(0, ("green", "yellow")), (1, ("yellow", "red"))])
def test_anomaly_rate_bands(spark, index, bands):
    """Just below a bound is one band, at the bound the next."""
    bound = round(dashboard.ANOMALY_RATE_BANDS[index] * 300)
    now = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    for flagged, band in zip((bound - 1, bound), bands):
        logs = spark.range(flagged).select(F.lit(now - dt.timedelta(seconds=9)).alias("timestamp"), F.lit(True).alias("is_anomaly"))
        assert dashboard.anomaly_rate(logs, now).first()["band"] == band


def test_estimated_addresses_are_close(spark, sf_dir):
    keys = ["window_start", "endpoint", "ip_class"]
    exact = windowed_metrics(request_logs(spark, sf_dir)).select(*keys, F.col("unique_ips").alias("exact"))
    both = reports.run_windowed_metrics_approx(spark, sf_dir).join(exact, keys)
    error = F.abs(F.col("unique_ips") - F.col("exact")) / F.greatest("exact", F.lit(1))
    worst = both.agg(F.count("*").alias("n"), F.percentile(error, 0.99).alias("e")).first()
    assert worst["n"] > 1000 and worst["e"] <= 0.15


def test_estimated_p95_is_within_its_rank_error(spark, sf_dir):
    logs = request_logs(spark, sf_dir).where("timestamp IS NOT NULL AND response_time IS NOT NULL")
    found = reports.run_latency_p95_approx(spark, sf_dir).where("n >= 100")
    ranks = logs.join(found, "endpoint").groupBy("endpoint", "n").agg(
        (F.count_if(F.col("response_time") < F.col("p95")) / F.col("n")).alias("below"),
        (F.count_if(F.col("response_time") <= F.col("p95")) / F.col("n")).alias("upto"),
    ).collect()
    assert ranks and all(r["below"] <= 0.951 and r["upto"] >= 0.949 for r in ranks)
