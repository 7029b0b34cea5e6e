"""Runnable reports for the on-call and product teams."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from logbeacon.operators.enrich import distinct_request_logs, enrich_logs, timed_logs
from logbeacon.operators.failures import ALLOWED_SHARE, endpoint_error_budget, failure_hotspots, suspicious_networks
from logbeacon.operators.incidents import incident_report
from logbeacon.operators.journeys import FUNNEL_STAGES, checkout_funnel, seasonal_traffic_shifts
from logbeacon.operators.model import choose_model
from logbeacon.operators.reviews import detector_accuracy, latency_thresholds
from logbeacon.operators.scoring import cluster_scores, rule_scores
from logbeacon.operators.verdicts import classify, request_features, train_classifier
from logbeacon.plans.common import prepare
from logbeacon.plans.jobs import ENRICHED_TABLE_COLUMNS, ROWS_PER_TASK
from logbeacon.session import fresh_dir
from logbeacon.sources import writers
from logbeacon.sources.tables import anomaly_reviews, model_centres, request_logs


def _requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Some columns of every timed request, once.

    Replays are equal in every column and differ from other requests in
    ``log_id``, so only the columns that a report needs are read and shuffled.
    More rows are spread over more tasks, as each task holds its rows in memory.
    """
    prepare(spark)
    logs = request_logs(spark, data_dir)
    tasks = max(spark.sparkContext.defaultParallelism, -(-logs.count() // ROWS_PER_TASK))
    return distinct_request_logs(timed_logs(logs).select("log_id", "timestamp", *columns).repartition(tasks, "log_id"))


def run_incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts joined into incidents per endpoint."""
    return incident_report(_requests(spark, data_dir, "endpoint", "ip", "status_code", "response_time"))


def run_detector_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ladder and the saved model against human verdicts, day by day."""
    logs = _requests(spark, data_dir, "status_code", "response_time", "bytes_sent")
    columns = ("log_id", "timestamp", "is_anomaly", "detection_method")
    scored = rule_scores(logs).select(*columns)
    model = choose_model(model_centres(spark, data_dir))
    if model is not None:
        scored = scored.union(cluster_scores(logs, model).select(*columns))
    return detector_accuracy(scored, anomaly_reviews(spark, data_dir))


def run_tune_latency_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best latency limit for each HTTP method."""
    return latency_thresholds(_requests(spark, data_dir, "method", "response_time"), anomaly_reviews(spark, data_dir))


def run_train_request_classifier(
    spark: SparkSession,
    data_dir: str,
    split: dt.datetime = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc),
    output: str | None = None,
) -> DataFrame:
    """Learn from the reviews before ``split``, save the classifier and score every request with it."""
    features = request_features(
        _requests(spark, data_dir, "ip", "endpoint", "user_agent", "status_code", "response_time", "bytes_sent")
    )
    path = output or fresh_dir(spark, "classifier")
    train_classifier(features, anomaly_reviews(spark, data_dir), split).write().overwrite().save(path)
    return classify(features, PipelineModel.load(path))


def run_checkout_funnel(spark: SparkSession, data_dir: str, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """Sessions per day from catalogue to cart to checkout."""
    return checkout_funnel(_requests(spark, data_dir, "session_id", "endpoint", "status_code"), stages)


def run_seasonal_traffic_shifts(
    spark: SparkSession,
    data_dir: str,
    first_date: dt.date = dt.date(2026, 3, 8),
    last_date: dt.date = dt.date(2026, 3, 14),
    factor: float = 3,
) -> DataFrame:
    """Hours in which an endpoint got far more or far less traffic than usual."""
    return seasonal_traffic_shifts(_requests(spark, data_dir, "endpoint"), first_date, last_date, factor)


def run_failure_hotspots(spark: SparkSession, data_dir: str, min_failures: int = 5, limit: float = 4) -> DataFrame:
    """Endpoints, methods, programs and addresses on which each hour's failures concentrate."""
    logs = _requests(spark, data_dir, "endpoint", "method", "user_agent", "ip", "status_code")
    return failure_hotspots(logs, min_failures, limit)


def run_endpoint_error_budget(spark: SparkSession, data_dir: str, allowed_share: float = ALLOWED_SHARE) -> DataFrame:
    """The share of each endpoint's monthly error budget used, day by day."""
    return endpoint_error_budget(_requests(spark, data_dir, "endpoint", "status_code"), allowed_share)


def run_suspicious_networks(spark: SparkSession, data_dir: str, min_suspicious: int = 2) -> DataFrame:
    """Address ranges to block, from human verdicts; requests without a time count too."""
    prepare(spark)
    logs = request_logs(spark, data_dir).select("log_id", "ip", "user_id", "ingested_at")
    return suspicious_networks(distinct_request_logs(logs), anomaly_reviews(spark, data_dir), min_suspicious)


def run_convert_log_table(
    spark: SparkSession, data_dir: str, source_format: str = "parquet", target_format: str = "orc", root: str | None = None
) -> DataFrame:
    """Store the enriched log table in one format, move it to another and read it back."""
    prepare(spark)
    root = root or fresh_dir(spark, "convert")
    writers.require_format(spark, source_format)
    writers.require_format(spark, target_format)
    rows = enrich_logs(timed_logs(request_logs(spark, data_dir))).select(*ENRICHED_TABLE_COLUMNS)
    writers.write_partitioned(rows, f"{root}/source", fmt=source_format)
    writers.convert_table(spark, f"{root}/source", f"{root}/target", source_format, target_format)
    return writers.read_table(spark, f"{root}/target", fmt=target_format).select(*ENRICHED_TABLE_COLUMNS)
