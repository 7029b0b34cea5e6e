"""Writers of log tables, JSON exports and topic messages.

Stored log tables are partitioned by ``date`` and ``hour``.  Their format is
the session's ``spark.sql.sources.default`` (Parquet unless set otherwise),
so one setting moves every job to another format.  Before a partitioned write, rows are rebalanced on the partition columns: adaptive
execution then splits a hot hour across tasks and packs quiet hours
together, so neither one huge task nor thousands of tiny files appear.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.schema import PARTITION_COLUMNS, RAW_LOG_COLUMNS, REQUEST_LOG_SCHEMA
from logbeacon.sources.schema_history import record_schema, recorded_schema, stored_schema

# Timestamps in JSON text: ISO-8601 with microseconds and a zone offset
# ("Z" for UTC), which the log parser reads back exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_WRITE_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "ignoreNullFields": "false", "timeZone": "UTC"}
JSON_READ_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC"}


def write_partitioned(
    rows: DataFrame, path: str, mode: str = "append", replace_partitions: bool = False, fmt: str | None = None
) -> None:
    """Write a log table partitioned by date and hour, noting the columns it gains.

    ``replace_partitions`` overwrites only the partitions present in
    ``rows`` (dynamic partition overwrite) and leaves the others alone.
    """
    record_schema(rows, path, fmt, afresh=mode == "overwrite" and not replace_partitions)
    writer = rows.hint("rebalance", *PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS)
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.options(**JSON_WRITE_OPTIONS).save(path, format=fmt)


def read_table(spark: SparkSession, path: str, merge_schema: bool = False, fmt: str | None = None) -> DataFrame:
    """Read a stored table, files of older and newer layouts together; missing columns read NULL.

    The layout comes from the table's history.  Only a table without one is
    read as its files are: with ``merge_schema`` all their footers make up the
    layout, else any one of them does.
    """
    layout = recorded_schema(spark, path) or (stored_schema(spark, path, fmt) if merge_schema else None)
    return spark.read.options(**JSON_READ_OPTIONS).load(path, format=fmt, schema=layout)


def require_format(spark: SparkSession, fmt: str) -> None:
    """Raise ValueError unless the session can read tables of this format."""
    nowhere = f"/{uuid.uuid4().hex}"
    try:
        spark.read.format(fmt).schema("x int").load(nowhere)
    except (PySparkException, Py4JJavaError) as exc:
        if "DATA_SOURCE_NOT_FOUND" in str(exc):
            raise ValueError(f"table format {fmt!r} is not installed") from exc


def _content(table: DataFrame) -> DataFrame:
    """Rows of each partition, and a sum over the hashes of their values that ignores order only."""
    values = F.xxhash64(*[F.struct(F.col(c).isNull(), c) for c in sorted(table.columns)])
    return table.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows"), F.sum(values.cast("decimal(20,0)")).alias("content"))


def convert_table(spark: SparkSession, source: str, target: str, source_format: str, target_format: str) -> None:
    """Copy a partitioned log table to a new location in another format; the source is only read.

    The copy has the columns and types of the source in every format, text
    formats included.  Raises RuntimeError when a partition of the copy, read
    back, has another number of rows or other values.
    """
    require_format(spark, source_format)
    require_format(spark, target_format)
    write_partitioned(read_table(spark, source, merge_schema=True, fmt=source_format), target, mode="error", fmt=target_format)
    before, after = (
        _content(read_table(spark, path, merge_schema=True, fmt=fmt)).alias(side)
        for side, path, fmt in (("before", source, source_format), ("after", target, target_format))
    )
    same = reduce(and_, (F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in PARTITION_COLUMNS))
    equal = F.col("before.rows").eqNullSafe(F.col("after.rows")) & F.col("before.content").eqNullSafe(F.col("after.content"))
    differing = before.join(after, same, "full").where(~equal).count()
    if differing:
        raise RuntimeError(f"the copy at {target} differs from {source} in {differing} partitions; {target_format} may not keep all values")


def export_json_lines(logs: DataFrame, path: str) -> None:
    """Save rows as JSON Lines files (splittable), NULL fields written out."""
    logs.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str, schema=REQUEST_LOG_SCHEMA, array_form: bool = False) -> DataFrame:
    """Read JSON Lines back with a fixed schema.

    ``array_form`` reads files that each hold one JSON array of rows instead
    (such a file cannot be split, so it is read by one task per file).
    """
    reader = spark.read.schema(schema).options(**JSON_READ_OPTIONS)
    if array_form:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def keyed_json_messages(logs: DataFrame) -> DataFrame:
    """Topic messages of log rows: key is the client address, value the twelve raw fields.

    An empty or missing address gives a NULL key; NULL fields stay in the
    JSON as ``null``.  The time is written with microseconds and ``Z``.
    """
    key = F.when(F.col("ip") != "", F.col("ip"))
    value = F.to_json(F.struct(*[F.col(c) for c in RAW_LOG_COLUMNS]), JSON_WRITE_OPTIONS)
    return logs.select(key.alias("key"), value.alias("value"))


def publish_messages(messages: DataFrame, topic: str, servers: str | None = None, path: str | None = None, fmt: str = "kafka") -> None:
    """Send key/value messages to the log topic.

    With ``fmt="kafka"`` they go to ``topic`` on the brokers ``servers``
    through Spark's Kafka sink (which needs the Kafka connector on the
    classpath); any other format writes them under ``path`` instead, which
    is how the topic is stood in for where no broker runs.
    """
    if fmt == "kafka":
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    else:
        messages.write.mode("append").format(fmt).save(f"{path.rstrip('/')}/{topic}")
