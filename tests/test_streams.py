"""Streaming pipelines: restart without loss or repeats, and equality with batch."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from logbeacon.operators.entries import normalize_entries
from logbeacon.operators.live import sliding_live_metrics
from logbeacon.operators.model import choose_model
from logbeacon.operators.windows import window_anomalies, windowed_metrics
from logbeacon.plans.jobs import write_enriched_table
from logbeacon.sources.messages import parse_json_logs
from logbeacon.sources.tables import log_messages, request_logs
from logbeacon.streaming import pipelines

ONCE = {"availableNow": True}


def stage_topic(spark, data_dir, folder, parts=4):
    """Split the topic into arrival-ordered files; return the folder per slice."""
    msgs = log_messages(spark, data_dir)
    slices = msgs.withColumn("slice", F.ntile(parts).over(Window.orderBy("msg_offset")))
    for i in range(1, parts + 1):
        slices.where(F.col("slice") == i).drop("slice").coalesce(1).write.mode("append").parquet(f"{folder}/slice={i}")
    return [f"{folder}/slice={i}" for i in range(1, parts + 1)]


def run(queries):
    for q in queries:
        q.awaitTermination()
        assert q.exception() is None


def test_topic_stored_as_a_folder_streams_too(spark, small_dir, scratch):
    from logbeacon.plans import streams

    folder = f"{scratch}/data"
    log_messages(spark, small_dir).repartition(3).write.parquet(f"{folder}/log_messages.parquet")
    got = streams.run_ingest_enriched_logs(spark, folder, root=f"{scratch}/run")
    assert got.count() == parse_json_logs(log_messages(spark, small_dir)).count()
