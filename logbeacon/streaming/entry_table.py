"""The live view's entries as a stored table that a stream keeps, read from its newest end.

Beside the entries, the stream stores their sums per minute, a day's in one place.
The latest minutes come straight from these sums, and their counts tell how many
hours back the latest entries reach, so a view opens only the files it shows.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logbeacon.functions.timeframes import UTC
from logbeacon.operators.entries import normalize_entries, recent_logs
from logbeacon.operators.live import minute_points, minute_sums
from logbeacon.streaming.hours import add_to_hours, read_hours, with_day, with_hour

ENTRY_TRIGGER = {"processingTime": "5 seconds"}

ENTRY_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType()), T.StructField("timestamp", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in ("source", "ip", "method", "endpoint")]
    + [T.StructField(c, T.IntegerType()) for c in ("status", "response_time")]
    + [T.StructField(c, T.StringType()) for c in ("user_id", "session_id")]
)
MINUTE_SCHEMA = T.StructType(
    [T.StructField("minute", T.TimestampType())] + [T.StructField(c, T.LongType()) for c in ("total_requests", "errors", "latency_sum")]
)


def _minutes_path(table: str) -> str:
    return f"{table}-minutes"


def _added(minutes: DataFrame) -> DataFrame:
    sums = (F.sum(c).alias(c) for c in ("total_requests", "errors", "latency_sum"))
    return minutes.groupBy("date", "hour", "minute").agg(*sums)


def start_entry_table(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Topic -> entries -> the stored entry table and its sums per minute."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        own = with_hour(batch, "timestamp").persist()
        add_to_hours(own, output, batch_id)
        minutes = with_day(minute_sums(own), "minute").persist()
        add_to_hours(minutes, _minutes_path(output), batch_id, _added)
        minutes.unpersist()
        own.unpersist()

    return (
        normalize_entries(messages).writeStream.foreachBatch(keep)
        .option("checkpointLocation", checkpoint).trigger(**(trigger or ENTRY_TRIGGER)).start()
    )


def _newest_first(spark: SparkSession, table: str) -> Iterator[DataFrame]:
    """Stored sums of the newest day, then of the newest two, four and so on; the last one has all days."""
    path = _minutes_path(table)
    # Listing the files tells the days; none is opened.
    files = spark.read.schema(MINUTE_SCHEMA).load(path).inputFiles()
    days = sorted({dt.date.fromisoformat(m[1]) for f in files if (m := re.search(r"/date=([^/]+)/", f))}, reverse=True)
    known = 1
    while True:
        yield _added(with_day(read_hours(spark, path, MINUTE_SCHEMA, [(day, 0) for day in days[:known]]), "minute"))
        if known >= len(days):
            return
        known *= 2


def stored_minute_series(spark: SparkSession, table: str, n: int = 10) -> DataFrame:
    """The chart points of the ``n`` latest minutes, from the stored sums."""
    for minutes in _newest_first(spark, table):
        if minutes.count() >= n:
            break
    return minute_points(minutes, n)


def stored_recent_logs(spark: SparkSession, table: str, n: int = 1000) -> DataFrame:
    """The ``n`` latest entries, newest first, from the hours that hold them."""
    for minutes in _newest_first(spark, table):
        per_hour = minutes.groupBy(F.unix_seconds(F.date_trunc("hour", "minute")).alias("start")).agg(F.sum("total_requests").alias("n"))
        hours = per_hour.orderBy(F.desc("start")).collect()
        reached = list(accumulate(r["n"] for r in hours))
        if reached and reached[-1] >= n:
            break
    starts = [dt.datetime.fromtimestamp(r["start"], UTC) for r, upto in zip(hours, reached, strict=True) if upto - r["n"] < n]
    return recent_logs(read_hours(spark, table, ENTRY_SCHEMA, [(t.date(), t.hour) for t in starts]), n)
