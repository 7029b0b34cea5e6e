"""Enrichment and de-duplication of request logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeacon.functions.categories import (
    endpoint_category,
    hour_traffic_peak,
    ip_class,
    method_category,
    response_time_category,
)

# Request flags: error from status 400, critical from 500, slow above 1000 ms.
ERROR_STATUS = 400
CRITICAL_STATUS = 500
SLOW_MS = 1000


def timed_logs(logs: DataFrame) -> DataFrame:
    """Rows with an event time; the only validation the log jobs apply."""
    return logs.where(F.col("timestamp").isNotNull())


def enrich_logs(logs: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Add calendar parts, request flags and category labels.

    Calendar parts follow the session time zone, which the jobs pin to UTC.
    ``processed_at`` fixes ``processed_timestamp``; by default it is the
    query's clock.  A NULL status or latency gives NULL flags.  All thirteen
    columns are one projection, so Catalyst fuses them with the scan.
    """
    ts = F.col("timestamp")
    status = F.col("status_code")
    latency = F.col("response_time")
    clock = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    return logs.withColumns(
        {
            "processed_timestamp": clock,
            "date": F.to_date(ts),
            "hour": F.hour(ts),
            "minute": F.minute(ts),
            "day_of_week": F.dayofweek(ts),
            "is_error": status >= ERROR_STATUS,
            "is_slow": latency > SLOW_MS,
            "is_critical_error": status >= CRITICAL_STATUS,
            "ip_class": ip_class("ip"),
            "endpoint_category": endpoint_category("endpoint"),
            "method_category": method_category("method"),
            "response_time_category": response_time_category("response_time"),
            "hour_traffic_peak": hour_traffic_peak(F.hour(ts)),
        }
    )


def distinct_request_logs(logs: DataFrame) -> DataFrame:
    """One row per logged request.

    The loader is at-least-once and a replayed row repeats every column, so
    distinct rows are distinct requests.  Spark plans this as a hash aggregate
    that combines before the shuffle; no hot key forms even when one client
    sends most of the traffic.
    """
    return logs.distinct()
