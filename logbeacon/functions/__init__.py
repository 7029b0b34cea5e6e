"""Column expressions used across the jobs; all are built-in Spark functions."""

from logbeacon.functions.categories import (
    endpoint_category,
    hour_traffic_peak,
    ip_class,
    log_level,
    method_category,
    response_time_category,
)
from logbeacon.functions.timeframes import day_start, recent_since, to_instant
from logbeacon.functions.timeparse import iso_timestamp

__all__ = [
    "day_start",
    "endpoint_category",
    "hour_traffic_peak",
    "ip_class",
    "iso_timestamp",
    "log_level",
    "method_category",
    "recent_since",
    "response_time_category",
    "to_instant",
]
