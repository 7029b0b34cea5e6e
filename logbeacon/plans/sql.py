"""SQL access: the ``logs`` and ``anomalies`` views, shipped queries and the SQL box.

``logs`` is the enriched request log plus the dashboard's ``status``,
``level`` and ``source`` columns, so the sample queries written for the
dashboard run unchanged.  The shipped queries are Spark SQL texts with named
parameters; the moment ``as_of`` and the range start are bound as literals,
so their bounds reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logbeacon.functions.categories import log_level
from logbeacon.functions.timeframes import day_start, to_instant
from logbeacon.operators.enrich import enrich_logs, timed_logs
from logbeacon.operators.entries import ENTRY_SOURCE
from logbeacon.operators.windows import window_anomalies, windowed_metrics
from logbeacon.plans.common import REPORT_AS_OF, prepare
from logbeacon.session import fresh_dir
from logbeacon.sources.tables import request_logs, sql_requests

log = logging.getLogger(__name__)

# Requests, errors (status 400 and up) and mean latency of the ten latest
# UTC minutes of the trailing day; the minute column is named "hour".
MINUTE_TRAFFIC = """
SELECT date_format(timestamp, 'yyyy-MM-dd HH:mm') AS hour,
       count(*) AS total_requests,
       count_if(status >= 400) AS errors,
       avg(response_time) AS avg_response_time
FROM logs
WHERE timestamp >= :since AND timestamp <= :as_of
GROUP BY 1
ORDER BY hour DESC
LIMIT 10
"""

# The five endpoints with the most failed requests in the trailing interval.
TOP_ERROR_ENDPOINTS = """
SELECT endpoint, count(*) AS error_count, avg(response_time) AS avg_response_time
FROM logs
WHERE status >= 400 AND timestamp >= :since AND timestamp <= :as_of
GROUP BY endpoint
ORDER BY error_count DESC, endpoint ASC NULLS LAST
LIMIT 5
"""

# The ten users with most page views since midnight; "session time" is the
# total latency over the number of views.
USER_SESSION_ANALYSIS = """
SELECT user_id,
       count(DISTINCT session_id) AS sessions,
       count(*) AS page_views,
       sum(response_time) / count(*) AS avg_session_time
FROM logs
WHERE timestamp >= :since AND timestamp <= :as_of
GROUP BY user_id
ORDER BY page_views DESC, user_id ASC NULLS LAST
LIMIT 10
"""

# Server errors and slow requests of the trailing interval per endpoint,
# source and level, largest group first.
RECENT_ANOMALIES = """
SELECT endpoint, source, level, count(*) AS anomaly_count, max(response_time) AS max_response_time
FROM logs
WHERE (level = 'ERROR' OR response_time > 1000) AND timestamp >= :since AND timestamp <= :as_of
GROUP BY endpoint, source, level
ORDER BY anomaly_count DESC, endpoint ASC NULLS LAST, level ASC
"""


def logs_view(logs: DataFrame) -> DataFrame:
    """Timed, enriched log rows with the dashboard's status, level and source."""
    return enrich_logs(timed_logs(logs)).withColumns(
        {"status": F.col("status_code"), "level": log_level("status_code"), "source": F.lit(ENTRY_SOURCE)}
    )


def register_log_views(spark: SparkSession, logs: DataFrame, name: str = "logs", alerts_name: str = "anomalies") -> None:
    """Make ``logs`` and ``anomalies`` queryable by SQL in this session."""
    view = logs_view(logs)
    view.createOrReplaceTempView(name)
    window_anomalies(windowed_metrics(view)).createOrReplaceTempView(alerts_name)


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = True) -> DataFrame:
    """Register a stored table under ``name``, discovering its partitions.

    Its format is the session's ``spark.sql.sources.default``, in which all jobs store their tables.
    """
    spark.catalog.createTable(name, path=path, source=spark.conf.get("spark.sql.sources.default"))
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _register(spark: SparkSession, data_dir: str) -> None:
    prepare(spark)
    register_log_views(spark, request_logs(spark, data_dir))


def run_register_log_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register both views and report the row count each one answers with."""
    _register(spark, data_dir)
    return spark.sql(
        "SELECT 'logs' AS name, count(*) AS rows FROM logs "
        "UNION ALL SELECT 'anomalies' AS name, count(*) AS rows FROM anomalies"
    )


def _shipped(spark: SparkSession, data_dir: str, text: str, span: dt.timedelta | None, as_of) -> DataFrame:
    _register(spark, data_dir)
    t = to_instant(as_of)
    since = day_start(t) if span is None else t - span
    return spark.sql(text, args={"since": since, "as_of": t})


def run_minute_traffic(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return _shipped(spark, data_dir, MINUTE_TRAFFIC, dt.timedelta(days=1), as_of)


def run_top_error_endpoints(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF, interval: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    return _shipped(spark, data_dir, TOP_ERROR_ENDPOINTS, interval, as_of)


def run_user_session_analysis(spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF) -> DataFrame:
    return _shipped(spark, data_dir, USER_SESSION_ANALYSIS, None, as_of)


def run_recent_anomalies(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = REPORT_AS_OF, interval: dt.timedelta = dt.timedelta(minutes=30)
) -> DataFrame:
    return _shipped(spark, data_dir, RECENT_ANOMALIES, interval, as_of)


# Both are off while submitted texts run.
BOX_SETTINGS = ("spark.sql.runSQLOnFiles", "spark.sql.unionOutputPartitioning")
TEXTS_AT_ONCE = 512
TEXTS_PER_JOB = 32
OUTCOME_SCHEMA = "text_id long, status string, error string"
SQL_BOX_COLUMNS = ["request_id", "client_id", "status", "error", "row"]


def _clean(text: str | None) -> str | None:
    if text is None:
        return None
    body = text.strip()
    while body.endswith(";"):
        body = body[:-1].rstrip()
    return body or None


# Literals and comments, which may hold any words; and calls of functions that run Java code.
SQL_TEXT = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/""", re.S)
JAVA_CALL = re.compile(r"\b(?:try_reflect|reflect|java_method)`?\s*\(", re.I)


def query_box_result(spark: SparkSession, text: str | None) -> tuple[str, str | None, DataFrame | None]:
    """Check one submitted text and plan it: (status, error, rows as JSON).

    Empty or blank text is rejected.  The text is planned as the body of
    ``SELECT * FROM (...)``, so Spark's own parser refuses anything that is
    not a query (DDL, DML, commands) before it can run; such text, calls of
    Java methods and invalid SQL come back as ``failed`` with the message.
    """
    body = _clean(text)
    if body is None:
        return "rejected", "empty query", None
    if JAVA_CALL.search(SQL_TEXT.sub(" ", body)):
        return "failed", "calls of Java methods are not allowed", None
    try:
        planned = spark.sql(f"SELECT * FROM (\n{body}\n) AS submitted")
        rows = planned.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
    except PySparkException as exc:
        return "failed", str(exc), None
    return "ok", None, rows


@contextmanager
def _time_limit(spark: SparkSession, seconds: float | None):
    """Interrupt what this thread runs in the session once ``seconds`` have passed (None: never)."""
    if seconds is None:
        yield
        return
    context, group = spark.sparkContext, f"limited-{uuid.uuid4().hex}"
    context.setJobGroup(group, "submitted text with a time limit", interruptOnCancel=True)
    timer = threading.Timer(seconds, context.cancelJobGroup, [group])
    timer.start()
    try:
        yield
    finally:
        timer.cancel()


def _run_together(spark: SparkSession, texts: list[Row], output: str, seconds: float | None) -> list[tuple[int, str, str | None]]:
    """Run some texts as one Spark job; if it fails, each half of them on its own."""
    planned = {r["text_id"]: query_box_result(spark, r["query_text"]) for r in texts}
    results = [rows.select(F.lit(i).cast("long").alias("text_id"), "row") for i, (_, _, rows) in planned.items() if rows is not None]
    done = [(i, status, error) for i, (status, error, _) in planned.items()]
    if not results:
        return done
    try:
        with _time_limit(spark, seconds):
            reduce(DataFrame.union, results).write.parquet(f"{output}/rows/job={uuid.uuid4().hex}")
    except (PySparkException, Py4JJavaError) as exc:  # errors raised while running, e.g. a failed cast
        if len(texts) == 1:
            return [(texts[0]["text_id"], "failed", str(exc))]
        half = len(texts) // 2
        return _run_together(spark, texts[:half], output, seconds) + _run_together(spark, texts[half:], output, seconds)
    return done


@contextmanager
def _box_settings(spark: SparkSession):
    """Refuse file paths in place of table names, and keep the texts of one job in separate tasks."""
    before = {name: spark.conf.get(name) for name in BOX_SETTINGS}
    for name in BOX_SETTINGS:
        spark.conf.set(name, "false")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def sql_box(
    spark: SparkSession, submissions: DataFrame, output: str, concurrency: int | None = None, seconds_per_text: float | None = None
) -> DataFrame:
    """Run every submitted text over the registered views and return its rows.

    One output row per result row (``row`` is the row as JSON), or a single
    row with NULL ``row`` for a rejected, failed or empty result.  Identical
    texts run once.  Texts are fetched and run a batch at a time and write their
    rows to folders under ``output``, so neither all texts nor any result passes
    through the driver at once.

    Texts that begin alike run in one Spark job, in which a grouping that
    several of them share, as when only their limits differ, reads the log
    once.  With ``seconds_per_text`` each text is its own job; one that runs
    longer is stopped and comes back as ``failed``, and the others go on.
    """
    numbered = submissions.select("query_text").distinct().select(F.monotonically_increasing_id().alias("text_id"), "query_text")
    numbered.write.parquet(f"{output}/texts")
    texts = spark.read.parquet(f"{output}/texts")
    workers = concurrency or max(1, min(16, spark.sparkContext.defaultParallelism))
    waiting, any_rows = texts.orderBy("query_text").toLocalIterator(), False
    together = TEXTS_PER_JOB if seconds_per_text is None else 1
    spark.createDataFrame([], OUTCOME_SCHEMA).write.parquet(f"{output}/outcomes")
    with _box_settings(spark), ThreadPoolExecutor(max_workers=workers) as pool:
        while batch := list(islice(waiting, TEXTS_AT_ONCE)):
            groups = [batch[i : i + together] for i in range(0, len(batch), together)]
            done = [one for group in pool.map(lambda g: _run_together(spark, g, output, seconds_per_text), groups) for one in group]
            spark.createDataFrame(done, OUTCOME_SCHEMA).write.mode("append").parquet(f"{output}/outcomes")
            any_rows = any_rows or any(status == "ok" for _, status, _ in done)
    outcomes = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{output}/outcomes")
    keyed = submissions.join(texts, submissions["query_text"].eqNullSafe(texts["query_text"])).join(outcomes, "text_id")
    if any_rows:
        keyed = keyed.join(spark.read.schema("row string, text_id long").parquet(f"{output}/rows"), "text_id", "left")
    else:
        keyed = keyed.withColumn("row", F.lit(None).cast("string"))
    return keyed.select("request_id", "client_id", "status", "error", "row")


def run_sql_box_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every SQL text submitted to the query box against the logs view."""
    _register(spark, data_dir)
    return sql_box(spark, sql_requests(spark, data_dir), fresh_dir(spark, "sql_box"))
