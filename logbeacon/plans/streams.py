"""Streaming jobs run to completion over the stored topic and log tables.

Each job starts its streaming query with an ``availableNow`` trigger, which
consumes everything present and stops, then returns its sink read back.
Checkpoints and sinks live in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.operators.enrich import timed_logs
from logbeacon.operators.model import choose_model
from logbeacon.operators.scoring import score_with_fallback
from logbeacon.operators.windows import ALERT_COLUMNS
from logbeacon.plans.common import prepare
from logbeacon.plans.jobs import write_enriched_table
from logbeacon.session import fresh_dir
from logbeacon.sources.tables import log_messages, model_centres, request_logs, table_path
from logbeacon.sources.writers import read_table
from logbeacon.streaming import entry_table, pipelines, rollup
from logbeacon.streaming.topic import file_messages, stream_location, table_stream

RUN_ONCE = {"availableNow": True}

# A backlog of topic files is read in batches of so many.
FILES_PER_BATCH = 100


def _topic(spark: SparkSession, data_dir: str):
    folder, pattern = stream_location(spark, table_path(data_dir, "log_messages"))
    return file_messages(spark, folder, file_pattern=pattern, max_files_per_trigger=FILES_PER_BATCH)


def _state_partitions(spark: SparkSession) -> int:
    """State partitions of a new stateful query: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _finish(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


def run_ingest_enriched_logs(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic into the partitioned enriched table; return the table."""
    prepare(spark)
    root = root or fresh_dir(spark, "ingest")
    _finish([pipelines.start_ingest(_topic(spark, data_dir), f"{root}/table", f"{root}/checkpoint", RUN_ONCE)])
    return spark.read.load(f"{root}/table").select(*pipelines.ENRICHED_STREAM_COLUMNS)


def run_score_stream_logs(spark: SparkSession, data_dir: str, use_model: bool = True, root: str | None = None) -> DataFrame:
    """Stream the topic through scoring into the rule or model table; return both tables."""
    prepare(spark)
    root = root or fresh_dir(spark, "scoring")
    model = choose_model(model_centres(spark, data_dir)) if use_model else None
    queries = pipelines.start_scoring(
        _topic(spark, data_dir), f"{root}/rule", f"{root}/model", f"{root}/checkpoint", model, use_model, RUN_ONCE
    )
    _finish(queries)
    tables = [t for t in (_read_if_written(spark, f"{root}/{name}") for name in ("rule", "model")) if t is not None]
    if not tables:
        # Nothing was kept: an empty table with the scored layout (planned, not run).
        batch = score_with_fallback(pipelines.enriched_messages(log_messages(spark, data_dir)), model, use_model)
        return spark.createDataFrame([], batch.select(*pipelines.SCORED_STREAM_COLUMNS).schema)
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A scored table read back, or None when this run wrote nothing there."""
    try:
        return read_table(spark, path, merge_schema=True).select(*pipelines.SCORED_STREAM_COLUMNS)
    except AnalysisException:
        return None


def run_detect_window_anomalies(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the enriched log table, follow it as a stream, and return the alerts emitted."""
    prepare(spark)
    root = root or fresh_dir(spark, "detect")
    write_enriched_table(request_logs(spark, data_dir), f"{root}/logs")
    stream = table_stream(spark, f"{root}/logs")
    _finish(pipelines.start_window_metrics(
        stream, f"{root}/alerts", f"{root}/checkpoint", trigger=RUN_ONCE, partitions=_state_partitions(spark)
    ))
    return spark.read.load(f"{root}/alerts").select(*ALERT_COLUMNS)


def run_live_metrics_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic's entries into sliding live measures; return each window's latest value."""
    prepare(spark)
    root = root or fresh_dir(spark, "live")
    _finish([pipelines.start_live_metrics(
        _topic(spark, data_dir), f"{root}/updates", f"{root}/checkpoint", RUN_ONCE
    )])
    return pipelines.current_live_metrics(spark.read.load(f"{root}/updates")).select(
        "window_start", "window_end", "requests", "errors", "events_per_sec", "error_rate",
        "avg_response_time", "active_sessions",
    )


ARRIVAL_SLICES = 7


def run_watermarked_window_counts(spark: SparkSession, data_dir: str, slices: int = ARRIVAL_SLICES) -> DataFrame:
    """Per-minute window metrics of the request log as it landed, without rows that came after their window closed.

    The log arrives in slices of landing time.  The stream runs once after each,
    from the same checkpoint, so its watermark moves as it would have live.
    """
    prepare(spark)
    root = fresh_dir(spark, "watermark")
    logs = timed_logs(request_logs(spark, data_dir))
    first, last = logs.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    edges = [first + (last - first) * i / slices for i in range(slices)] if first else []
    for start, end in zip(edges, [*edges[1:], None]):
        landed = logs.where(F.col("ingested_at") >= F.lit(start))
        (landed if end is None else landed.where(F.col("ingested_at") < F.lit(end))).write.mode("append").save(f"{root}/arrivals")
        _finish(pipelines.start_window_metrics(
            table_stream(spark, f"{root}/arrivals"), f"{root}/windows", f"{root}/checkpoint", alerts_only=False,
            trigger={"availableNow": True}, partitions=_state_partitions(spark),
        ))
    return spark.read.load(f"{root}/windows")


def run_endpoint_hour_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the topic into the hourly table per endpoint and return it."""
    prepare(spark)
    root = root or fresh_dir(spark, "rollup")
    _finish([rollup.start_hour_rollup(_topic(spark, data_dir), f"{root}/hours", f"{root}/checkpoint", RUN_ONCE)])
    return rollup.read_hour_rollup(spark, f"{root}/hours")


def _entry_table(spark: SparkSession, data_dir: str, root: str | None) -> str:
    """Stream the topic's entries into a stored table; returns its path."""
    prepare(spark)
    root = root or fresh_dir(spark, "entries")
    _finish([entry_table.start_entry_table(_topic(spark, data_dir), f"{root}/entries", f"{root}/checkpoint", RUN_ONCE)])
    return f"{root}/entries"


def run_stored_recent_logs(spark: SparkSession, data_dir: str, n: int = 1000, root: str | None = None) -> DataFrame:
    """Keep the entry table from the topic and read its latest entries."""
    return entry_table.stored_recent_logs(spark, _entry_table(spark, data_dir, root), n)


def run_stored_minute_series(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """Keep the entry table from the topic and read the chart points of its latest minutes."""
    return entry_table.stored_minute_series(spark, _entry_table(spark, data_dir, root), n)
