"""Readers for the stored tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Reading is lazy: filters and projections applied later reach the scan as
pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed request log: one row per request, replays included."""
    return read_table(spark, data_dir, "request_logs")


def log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages of the log topic, one row per message."""
    return read_table(spark, data_dir, "log_messages")


def model_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved parameters of the anomaly model, one row per version and cluster."""
    return read_table(spark, data_dir, "model_centres")


def sql_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL texts submitted to the query box."""
    return read_table(spark, data_dir, "sql_requests")


def anomaly_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of people on single requests."""
    return read_table(spark, data_dir, "anomaly_reviews")
