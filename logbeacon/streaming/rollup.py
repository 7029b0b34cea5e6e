"""Hourly traffic per endpoint, kept up to date from the log topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbeacon.schema import PARTITION_COLUMNS
from logbeacon.sources.messages import parse_json_logs
from logbeacon.sources.writers import write_partitioned
from logbeacon.streaming.hours import add_to_hours, read_hours

ROLLUP_TRIGGER = {"processingTime": "1 minute"}


def message_requests(messages: DataFrame) -> DataFrame:
    """The rollup's fields of each valid message, with an id that redeliveries share."""
    rows = parse_json_logs(messages, keep=("msg_key", "msg_value"))
    # Lengths keep a missing key apart from an empty one, and the key apart from the body.
    length = F.coalesce(F.length("msg_key").cast("string"), F.lit("-"))
    same = F.sha2(F.concat_ws(":", length, "msg_key", "msg_value"), 256)
    return rows.select(
        F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"), "endpoint", "ip", "status_code", "response_time",
        same.alias("request"),
    )


def hourly_traffic(requests: DataFrame) -> DataFrame:
    """Requests, errors, distinct addresses and mean latency per hour and endpoint, redeliveries once."""
    return requests.distinct().groupBy(*PARTITION_COLUMNS, "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.count_distinct("ip").alias("unique_ips"),
        F.avg("response_time").alias("avg_response_time"),
    )


def start_hour_rollup(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Correct the stored hours that each micro-batch touches.

    A batch adds its requests to those stored for their hours, then counts these
    hours anew and replaces them.  A redelivered message has the same time, so
    it meets its first copy within the hour; no message is too late, the stream
    keeps no state, and a batch that runs again after a failure changes nothing.
    """
    stored = f"{output}-requests"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.distinct().persist()
        hours = add_to_hours(own, stored, batch_id, DataFrame.distinct)
        if hours:
            known = read_hours(batch.sparkSession, stored, own.schema, hours)
            write_partitioned(hourly_traffic(known), output, replace_partitions=True)
        own.unpersist()

    return (
        message_requests(messages).writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or ROLLUP_TRIGGER)).start()
    )


def read_hour_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The stored table with one timestamp per hour."""
    start = F.timestamp_seconds(F.unix_seconds(F.col("date").cast("timestamp")) + 3600 * F.col("hour"))
    return spark.read.load(path).select(
        start.alias("hour_start"), "endpoint", "requests", "errors", "unique_ips", "avg_response_time"
    )
