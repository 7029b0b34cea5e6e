"""Ingest, scoring, window-detection and live-metrics streaming queries."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logbeacon.functions.timeframes import interval_seconds
from logbeacon.operators.enrich import enrich_logs
from logbeacon.operators.entries import normalize_entries
from logbeacon.operators.live import in_windows, merged_live_metrics, session_sums
from logbeacon.operators.scoring import ClusterModel, route_by_method, score_with_fallback
from logbeacon.operators.windows import streamed_window_metrics, window_anomalies
from logbeacon.schema import ENRICHED_COLUMNS, PARTITION_COLUMNS, RAW_LOG_COLUMNS, SCORE_COLUMNS
from logbeacon.sources.messages import parse_json_logs
from logbeacon.sources.schema_history import record_schema
from logbeacon.streaming.hours import OWN_COLUMNS, add_to_hours, read_hours, touched_hours, with_day, with_hour

INGEST_TRIGGER = {"processingTime": "10 seconds"}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
DETECT_TRIGGER = {"processingTime": "30 seconds"}
LIVE_TRIGGER = {"processingTime": "5 seconds"}

ENRICHED_STREAM_COLUMNS = ["msg_offset", *RAW_LOG_COLUMNS, *ENRICHED_COLUMNS]
SCORED_STREAM_COLUMNS = ENRICHED_STREAM_COLUMNS + SCORE_COLUMNS


@contextmanager
def state_partitions(frame: DataFrame, n: int | None):
    """Start a stateful query with ``n`` state partitions (None: the session's setting).

    A streaming query copies the session's settings when it starts, and its
    state keeps that partitioning for good, so the setting is applied only
    while the query starts and then restored for the caller's session.
    """
    if n is None:
        yield
        return
    conf = frame.sparkSession.conf
    before = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(n))
    try:
        yield
    finally:
        conf.set(SHUFFLE_PARTITIONS, before)


def enriched_messages(messages: DataFrame) -> DataFrame:
    """Parse, validate and enrich topic messages (stateless, one row per kept message)."""
    return enrich_logs(parse_json_logs(messages)).select(*ENRICHED_STREAM_COLUMNS)


def _partitioned_sink(rows: DataFrame, output: str, checkpoint: str, trigger: dict | None, name: str | None):
    record_schema(rows, output)
    # Adaptive execution sizes the tasks of each micro-batch: quiet hours share one, a busy hour is split.
    writer = (
        rows.hint("rebalance", *PARTITION_COLUMNS).writeStream
        .partitionBy(*PARTITION_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or INGEST_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(output)


def start_ingest(
    messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Topic -> parse -> valid time -> enrich -> table partitioned by date and hour."""
    return _partitioned_sink(enriched_messages(messages), output, checkpoint, trigger, name)


def start_scoring(
    messages: DataFrame,
    rule_output: str,
    model_output: str,
    checkpoint_root: str,
    model: ClusterModel | None,
    use_model: bool = True,
    trigger: dict | None = None,
    console: bool = False,
) -> list[StreamingQuery]:
    """Topic -> parse -> enrich -> score -> the table of the chosen method.

    The scorer is chosen once, here: the model when one is given and wanted,
    else the rules.  Rows go to the rule table or the model table by their
    method, with missing score fields filled; each table has its own
    checkpoint, so switching method between runs never mixes progress.  The
    optional console view prints the key columns of scored rows untruncated.
    """
    scored = score_with_fallback(enriched_messages(messages), model, use_model)
    rule_rows, model_rows = route_by_method(scored)
    method_is_model = use_model and model is not None
    rows, output, label = (model_rows, model_output, "model") if method_is_model else (rule_rows, rule_output, "rule")
    scored = rows.select(*SCORED_STREAM_COLUMNS)
    queries = [_partitioned_sink(scored, output, f"{checkpoint_root}/{label}", trigger, None)]
    if console:
        view = scored.select("timestamp", "ip", "endpoint", "is_anomaly", "anomaly_type", "ml_confidence", "detection_method")
        queries.append(
            view.writeStream.format("console").option("truncate", "false")
            .option("checkpointLocation", f"{checkpoint_root}/console").trigger(**(trigger or INGEST_TRIGGER)).start()
        )
    return queries


def start_window_metrics(
    logs: DataFrame,
    output: str,
    checkpoint: str,
    alerts_only: bool = True,
    delay: str = "2 minutes",
    window: str = "1 minute",
    trigger: dict | None = None,
    console: bool = False,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Append each window once the watermark passes its end (alerts only by default).

    State of a window is dropped when it is emitted, so the state store holds
    only the windows still open within the watermark delay.
    """
    metrics = streamed_window_metrics(logs.withWatermark("timestamp", delay), window)
    rows = window_anomalies(metrics) if alerts_only else metrics
    with state_partitions(rows, partitions):
        queries = [
            rows.writeStream.option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or DETECT_TRIGGER)).start(output)
        ]
        if console:
            queries.append(
                rows.writeStream.format("console").option("truncate", "false").outputMode("append")
                .option("checkpointLocation", f"{checkpoint}-console").trigger(**(trigger or DETECT_TRIGGER)).start()
            )
    return queries


def start_live_metrics(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    length: str = "60 seconds",
    slide: str = "5 seconds",
) -> StreamingQuery:
    """Emit the measures of every window that a micro-batch has touched into a table of updates.

    Each batch adds its sums per slide bucket and session to the stored ones of
    their hours, and merges those of the windows it touched.  The stream keeps
    no state, so an entry counts however late it comes, and both stored tables
    keep to a fixed number of files per hour.  The newest row per window is the
    current value (see ``current_live_metrics``).
    """
    sums = f"{output}-sums"
    seconds = interval_seconds(length)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = with_hour(session_sums(batch, slide), "bucket").persist()
        add_to_hours(own, sums, batch_id, added_sums)
        touched = in_windows(own.select("bucket").distinct(), length, slide).select("window_start").distinct().persist()
        # Buckets of a touched window lie in the hour of its start or of its end.
        ends = touched.select("window_start").union(touched.select(F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(seconds))))
        hours = touched_hours(with_hour(ends, "window_start"))
        if hours:
            stored = read_hours(spark, sums, own.schema, hours)
            fanned = in_windows(stored, length, slide).join(touched, "window_start", "left_semi")
            measures = with_day(merged_live_metrics(fanned, length), "window_start").withColumn("as_of_batch", F.lit(batch_id).cast("long"))
            measures = measures.persist()
            add_to_hours(measures, output, batch_id, newest_windows)
            measures.unpersist()
        touched.unpersist()
        own.unpersist()

    return (
        normalize_entries(messages).writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or LIVE_TRIGGER)).start()
    )


def added_sums(sums: DataFrame) -> DataFrame:
    """One row per slide bucket and session."""
    keys = [*PARTITION_COLUMNS, "bucket", "session_id"]
    return sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("n", "errors", "latency_sum")))


def newest_windows(updates: DataFrame) -> DataFrame:
    """The latest row of every window."""
    keys = [*PARTITION_COLUMNS, "window_start"]
    rest = [c for c in updates.columns if c not in keys]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*rest), "as_of_batch").alias("v")).select(*keys, "v.*")


def current_live_metrics(updates: DataFrame) -> DataFrame:
    """The latest value of every window in a table of live-metric updates."""
    return newest_windows(updates).drop(*OWN_COLUMNS, "as_of_batch")
