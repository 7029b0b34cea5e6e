"""Jobs of the live dashboard over the log topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logbeacon.operators import entries as E
from logbeacon.operators import live as L
from logbeacon.plans.common import REPORT_AS_OF, prepare
from logbeacon.sources.tables import log_messages


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return E.normalize_entries(log_messages(spark, data_dir))


def run_normalize_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir)


def run_display_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.display_entries(_entries(spark, data_dir))


def run_filter_logs(
    spark: SparkSession, data_dir: str, level: str | None = None, source: str | None = None,
    endpoint: str | None = None, limit: int = 100,
) -> DataFrame:
    return E.filter_logs(E.display_entries(_entries(spark, data_dir)), level, source, endpoint, limit)


def run_anomaly_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.anomaly_feed(E.display_entries(_entries(spark, data_dir)))


def run_recent_logs(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    return E.recent_logs(_entries(spark, data_dir), n)


def run_live_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return L.live_metrics(_entries(spark, data_dir), as_of)


def run_server_errors_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.server_errors_by_endpoint(_entries(spark, data_dir))


def run_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.user_activity(_entries(spark, data_dir))


def run_minute_series(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return L.minute_series(_entries(spark, data_dir), n)


def run_metric_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile bands for every sliding live window over the topic's entries."""
    return L.metric_status(L.sliding_live_metrics(_entries(spark, data_dir)))
