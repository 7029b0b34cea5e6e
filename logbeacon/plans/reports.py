"""Jobs over the request log: enrichment, windows, scores, reports, dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


from logbeacon.operators import dashboard, reports, traffic, windows
from logbeacon.operators.enrich import distinct_request_logs, enrich_logs, timed_logs
from logbeacon.operators.scoring import rule_scores
from logbeacon.plans.common import REPORT_AS_OF, prepare
from logbeacon.session import cut_lineage, fresh_dir
from logbeacon.sources.tables import request_logs


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return request_logs(spark, data_dir)


def run_enrich_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every timed request with calendar parts, flags and category labels."""
    return enrich_logs(timed_logs(_logs(spark, data_dir)))


def run_distinct_request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with loader replays removed."""
    return distinct_request_logs(_logs(spark, data_dir))


def run_windowed_metrics(spark: SparkSession, data_dir: str, window: str = "1 minute") -> DataFrame:
    """Per-minute traffic, latency, errors and exact distinct addresses."""
    return windows.windowed_metrics(_logs(spark, data_dir), window)


def run_windowed_metrics_approx(spark: SparkSession, data_dir: str, window: str = "1 minute") -> DataFrame:
    """Per-minute metrics with HyperLogLog++ distinct addresses (5% RSD)."""
    return windows.windowed_metrics(_logs(spark, data_dir), window, exact=False, rsd=0.05)


def window_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the one-minute windows over the whole request log."""
    return windows.window_anomalies(windows.windowed_metrics(_logs(spark, data_dir)))


def run_window_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which endpoints were unhealthy, when, and why."""
    return window_alerts(spark, data_dir)


def run_relative_traffic_spikes(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Windows with more than three times the mean window request count."""
    metrics = cut_lineage(windows.windowed_metrics(_logs(spark, data_dir)).drop("unique_ips"))
    return windows.relative_traffic_spikes(metrics, factor)


def run_sliding_endpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows sliding every minute, per endpoint."""
    return windows.sliding_endpoint_metrics(_logs(spark, data_dir))


def run_rule_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-ladder score of every timed request."""
    scored = rule_scores(timed_logs(_logs(spark, data_dir)))
    return scored.select(
        "log_id", "status_code", "response_time",
        "anomaly_score", "is_anomaly", "ml_confidence", "anomaly_type", "detection_method",
    )


def run_top_endpoints(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.top_endpoints(_logs(spark, data_dir), as_of)


def run_errors_by_hour(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.errors_by_hour(_logs(spark, data_dir), as_of)


def run_user_stats(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.user_stats(_logs(spark, data_dir), as_of)


def run_anomaly_class_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.anomaly_class_summary(_logs(spark, data_dir), as_of)


def run_confidence_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.confidence_summary(_logs(spark, data_dir), as_of)


def run_anomalies_by_hour(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.anomalies_by_hour(_logs(spark, data_dir), as_of)


def run_anomaly_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.anomaly_type_summary(window_alerts(spark, data_dir))


def run_top_anomalous_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_anomalous_endpoints(window_alerts(spark, data_dir))


def run_error_endpoints_daily(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.error_endpoints_daily(_logs(spark, data_dir), as_of)


def run_temporal_patterns(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return reports.temporal_patterns(_logs(spark, data_dir), as_of)


def run_daily_endpoint_health(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Backfill the daily endpoint health table, partitioned by date, and read it back."""
    logs = _logs(spark, data_dir)
    health = reports.daily_endpoint_health(logs)
    path = output or fresh_dir(spark, "daily_endpoint_health")
    health.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").save(path)
    stored = spark.read.load(path)
    return stored.select(
        "date", "endpoint", "requests", "errors", "server_errors",
        "avg_response_time", "p95_response_time", "alert_minutes",
    )


def run_log_volume_rate(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.log_volume_rate(_logs(spark, data_dir), as_of)


def run_anomaly_rate(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.anomaly_rate(_logs(spark, data_dir), as_of)


def run_latency_p95(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.latency_p95(_logs(spark, data_dir), as_of)


def run_latency_p95_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.latency_p95_approx(_logs(spark, data_dir))


def run_endpoint_volume_series(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.endpoint_volume_series(_logs(spark, data_dir), as_of)


def run_endpoint_error_ratio(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.endpoint_error_ratio(_logs(spark, data_dir), as_of)


def run_confidence_rate(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.confidence_rate(_logs(spark, data_dir), as_of)


def run_top_anomalous_ips(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return dashboard.top_anomalous_ips(_logs(spark, data_dir), as_of)




def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows land per event date, and the share a two-minute watermark drops."""
    return traffic.late_arrival_profile(_logs(spark, data_dir))


def run_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, errors and duration of every client session (30-minute inactivity gap)."""
    return traffic.session_summary(_logs(spark, data_dir))


def run_endpoint_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic, errors and latency per route, with item ids folded out of the paths."""
    return traffic.endpoint_template_report(_logs(spark, data_dir))


def run_crawler_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of traffic, errors and latency per user-agent family (crawlers, scripts, browsers)."""
    return traffic.crawler_share(_logs(spark, data_dir))
