"""Jobs over the log topic: parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logbeacon.plans.common import prepare
from logbeacon.session import fresh_dir
from logbeacon.sources.messages import parse_json_logs, quarantine_bad_messages
from logbeacon.sources.tables import log_messages


def run_parse_json_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log rows of every message with a valid event time."""
    prepare(spark)
    return parse_json_logs(log_messages(spark, data_dir))


def run_quarantine_bad_messages(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the dropped messages with their reason to a table of their own; return it."""
    prepare(spark)
    bad = quarantine_bad_messages(log_messages(spark, data_dir))
    path = output or fresh_dir(spark, "quarantine")
    bad.write.mode("append").save(path)
    return spark.read.load(path)
