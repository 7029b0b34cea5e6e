"""Table jobs: backfill, schema widening, export, publishing and the batch report runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.operators import reports, windows
from logbeacon.operators.enrich import distinct_request_logs, enrich_logs, timed_logs
from logbeacon.operators.layout import compact_table, table_file_profile
from logbeacon.operators.model import choose_model
from logbeacon.operators.scoring import rule_scores, score_with_fallback
from logbeacon.plans.common import REPORT_AS_OF, prepare
from logbeacon.schema import ENRICHED_COLUMNS, PARTITION_COLUMNS, REQUEST_LOG_SCHEMA, SCORE_COLUMNS
from logbeacon.session import fresh_dir
from logbeacon.sources import writers
from logbeacon.sources.tables import model_centres, request_logs

LOG_COLUMNS = [f.name for f in REQUEST_LOG_SCHEMA.fields]
ENRICHED_TABLE_COLUMNS = LOG_COLUMNS + ENRICHED_COLUMNS
SCORED_TABLE_COLUMNS = ENRICHED_TABLE_COLUMNS + SCORE_COLUMNS


def backfill_enriched_table(logs: DataFrame, path: str) -> None:
    """Load landed request rows into the partitioned enriched table, once per request.

    Replays are removed on ``log_id`` and rows without a time are left out;
    only the partitions this load touches are replaced, so running it again
    on the same input leaves the table as it was.
    """
    # Filter before de-duplicating: copies share their time, and the filter
    # cannot be pushed below the de-duplication's shuffle by the optimizer.
    rows = enrich_logs(distinct_request_logs(timed_logs(logs)))
    writers.write_partitioned(rows.select(*ENRICHED_TABLE_COLUMNS), path, replace_partitions=True)


def write_enriched_table(logs: DataFrame, path: str) -> None:
    """Append every timed row, repeats included, to a partitioned enriched table."""
    writers.write_partitioned(enrich_logs(timed_logs(logs)).select(*ENRICHED_TABLE_COLUMNS), path)


def read_enriched_table(spark: SparkSession, path: str, columns=ENRICHED_TABLE_COLUMNS) -> DataFrame:
    return spark.read.load(path).select(*columns)


def run_backfill_enriched_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Backfill the partitioned enriched table from the landed log and return it read back."""
    prepare(spark)
    path = output or fresh_dir(spark, "enriched")
    backfill_enriched_table(request_logs(spark, data_dir), path)
    return read_enriched_table(spark, path)


def run_table_file_profile(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the enriched table, then profile its files, bytes and rows per partition."""
    prepare(spark)
    path = output or fresh_dir(spark, "enriched")
    write_enriched_table(request_logs(spark, data_dir), path)
    return table_file_profile(spark.read.load(path)).select("date", "hour", "files", "bytes", "rows")


def run_widen_scored_table(
    spark: SparkSession,
    data_dir: str,
    split: dt.datetime = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc),
    output: str | None = None,
) -> DataFrame:
    """Older rows enriched, newer rows enriched and scored, in one table read under one schema."""
    prepare(spark)
    path = output or fresh_dir(spark, "scored")
    timed = timed_logs(request_logs(spark, data_dir))
    older = enrich_logs(timed.where(F.col("timestamp") < F.lit(split)))
    newer = rule_scores(enrich_logs(timed.where(F.col("timestamp") >= F.lit(split))))
    writers.write_partitioned(older.select(*ENRICHED_TABLE_COLUMNS), path)
    writers.write_partitioned(newer.select(*SCORED_TABLE_COLUMNS), path)
    return writers.read_table(spark, path, merge_schema=True).select(*SCORED_TABLE_COLUMNS)


def run_export_json_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Save the request log as JSON Lines and return the folder read back."""
    prepare(spark)
    path = output or fresh_dir(spark, "json")
    writers.export_json_lines(request_logs(spark, data_dir), path)
    return writers.read_json_lines(spark, path).select(*LOG_COLUMNS)


def run_publish_keyed_json(
    spark: SparkSession, data_dir: str, topic: str = "web-logs", servers: str | None = None, output: str | None = None
) -> DataFrame:
    """Publish every log row as a keyed JSON message; return the messages sent.

    Without broker addresses the topic is a folder under the shared folder.
    """
    prepare(spark)
    messages = writers.keyed_json_messages(request_logs(spark, data_dir))
    if servers:
        writers.publish_messages(messages, topic, servers=servers)
        return messages
    path = output or fresh_dir(spark, "topic")
    writers.publish_messages(messages, topic, path=path, fmt="parquet")
    return spark.read.parquet(f"{path}/{topic}").select("key", "value")


def report_rows(named: dict[str, DataFrame], show: bool = True) -> DataFrame:
    """Print each report and return all of them as (report, position, row as JSON)."""
    parts = []
    for i, (name, frame) in enumerate(named.items()):
        if show:
            print(f"== {name}")
            frame.show(truncate=False)
        row = F.to_json(F.struct(*[F.col(f"`{c}`") for c in frame.columns]))
        parts.append(frame.select(F.lit(name).alias("report"), F.lit(i).alias("position"), row.alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_ingest_analytics_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Store the enriched table, then print its three reports over recent rows."""
    prepare(spark)
    path = fresh_dir(spark, "enriched")
    write_enriched_table(request_logs(spark, data_dir), path)
    table = read_enriched_table(spark, path)
    return report_rows(
        {
            "top_endpoints": reports.top_endpoints(table, as_of),
            "errors_by_hour": reports.errors_by_hour(table, as_of),
            "user_stats": reports.user_stats(table, as_of),
        }
    )


def run_scoring_analytics_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    """Store the scored table (saved model, else rules), then print its three reports."""
    prepare(spark)
    path = fresh_dir(spark, "scored")
    model = choose_model(model_centres(spark, data_dir))
    scored = score_with_fallback(enrich_logs(timed_logs(request_logs(spark, data_dir))), model)
    writers.write_partitioned(scored.select(*SCORED_TABLE_COLUMNS), path)
    table = spark.read.load(path)
    return report_rows(
        {
            "anomaly_class_summary": reports.anomaly_class_summary(table, as_of),
            "confidence_summary": reports.confidence_summary(table, as_of),
            "anomalies_by_hour": reports.anomalies_by_hour(table, as_of),
        }
    )


def run_anomaly_history_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the window-alert table, then print the per-type summary and top pairs."""
    prepare(spark)
    path = fresh_dir(spark, "alerts")
    alerts = windows.window_anomalies(windows.windowed_metrics(request_logs(spark, data_dir)))
    alerts.write.mode("append").save(path)
    stored = spark.read.load(path)
    return report_rows(
        {
            "anomaly_type_summary": reports.anomaly_type_summary(stored),
            "top_anomalous_endpoints": reports.top_anomalous_endpoints(stored),
        }
    )


SMALL_FILES = 4
ROWS_PER_TASK = 250_000


def run_compact_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a log table that many small appends have left in many small files."""
    prepare(spark)
    root = fresh_dir(spark, "compact")
    rows = enrich_logs(timed_logs(request_logs(spark, data_dir))).select(*ENRICHED_TABLE_COLUMNS)
    # Four small files per hour at most, written by as many tasks as the rows need.
    tasks = max(SMALL_FILES, -(-rows.count() // ROWS_PER_TASK))
    piece = F.pmod(F.xxhash64("log_id"), F.lit(SMALL_FILES))
    rows.repartition(tasks, *PARTITION_COLUMNS, piece).write.partitionBy(*PARTITION_COLUMNS).save(f"{root}/source")
    return compact_table(spark, f"{root}/source", f"{root}/target").select(*ENRICHED_TABLE_COLUMNS)
