"""Column lists and schemas of the log tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve raw fields a log producer sends, in message order.
RAW_LOG_FIELDS = [
    ("timestamp", T.StringType()),
    ("ip", T.StringType()),
    ("method", T.StringType()),
    ("endpoint", T.StringType()),
    ("status_code", T.IntegerType()),
    ("response_time", T.IntegerType()),
    ("user_agent", T.StringType()),
    ("user_id", T.StringType()),
    ("session_id", T.StringType()),
    ("bytes_sent", T.IntegerType()),
    ("referer", T.StringType()),
    ("query_params", T.StringType()),
]
RAW_LOG_COLUMNS = [name for name, _ in RAW_LOG_FIELDS]

# Raw message schema: the event time stays text until it is validated.
RAW_LOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_LOG_FIELDS])

# The landed request log: raw fields with a typed time, plus loader columns.
REQUEST_LOG_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType(), True)]
    + [
        T.StructField(n, T.TimestampType() if n == "timestamp" else t, True)
        for n, t in RAW_LOG_FIELDS
    ]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)

# Columns that enrichment adds, in order.
ENRICHED_COLUMNS = [
    "processed_timestamp",
    "date",
    "hour",
    "minute",
    "day_of_week",
    "is_error",
    "is_slow",
    "is_critical_error",
    "ip_class",
    "endpoint_category",
    "method_category",
    "response_time_category",
    "hour_traffic_peak",
]

# Columns that scoring adds, in order.
SCORE_COLUMNS = ["anomaly_score", "is_anomaly", "ml_confidence", "anomaly_type", "detection_method"]

# Layout of the stored log tables.
PARTITION_COLUMNS = ["date", "hour"]

# Columns of one topic message.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("msg_value", T.StringType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
    ]
)


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every field, nested ones included, nullable."""

    def relax(dt: T.DataType) -> T.DataType:
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, relax(f.dataType), True) for f in dt.fields])
        if isinstance(dt, T.ArrayType):
            return T.ArrayType(relax(dt.elementType), True)
        if isinstance(dt, T.MapType):
            return T.MapType(dt.keyType, relax(dt.valueType), True)
        return dt

    return relax(schema)
