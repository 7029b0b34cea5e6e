"""Category labels of a request.

Each function maps a column to a label with a ``when`` chain in which the
first matching branch wins.  Tests are case-sensitive and do not trim, so
``get`` is not a read method and ``/API/`` is not an API path.  Prefix and
threshold lists are parameters whose defaults are the log jobs' rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address prefixes of the internal network; everything else, NULL included, is external.
INTERNAL_IP_PREFIXES = ("192.168", "10.")

# Path prefix -> endpoint category, tested in this order; no match is 'web'.
ENDPOINT_PREFIXES = (("/api/", "api"), ("/admin", "admin"), ("/auth", "auth"))

# HTTP methods per category, compared exactly; anything else is 'other'.
READ_METHODS = ("GET", "HEAD")
WRITE_METHODS = ("POST", "PUT", "PATCH")
DELETE_METHODS = ("DELETE",)

# Latency bands in ms: below 100 fast, below 500 medium, below 1000 slow, else very_slow.
LATENCY_BANDS = ((100, "fast"), (500, "medium"), (1000, "slow"))

# Hours of day, inclusive: 9-17 business hours, 18-22 evening, else off hours.
BUSINESS_HOURS = (9, 17)
EVENING_HOURS = (18, 22)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_class(ip: Column | str, internal_prefixes: Sequence[str] = INTERNAL_IP_PREFIXES) -> Column:
    ip = _col(ip)
    test = F.lit(False)
    for prefix in internal_prefixes:
        test = test | F.coalesce(ip.startswith(prefix), F.lit(False))
    return F.when(test, "internal").otherwise("external")


def endpoint_category(endpoint: Column | str, prefixes=ENDPOINT_PREFIXES) -> Column:
    endpoint = _col(endpoint)
    expr = None
    for prefix, label in prefixes:
        cond = F.coalesce(endpoint.startswith(prefix), F.lit(False))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("web")


def method_category(method: Column | str) -> Column:
    method = _col(method)
    return (
        F.when(method.isin(*READ_METHODS), "read")
        .when(method.isin(*WRITE_METHODS), "write")
        .when(method.isin(*DELETE_METHODS), "delete")
        .otherwise("other")
    )


def response_time_category(latency: Column | str, bands=LATENCY_BANDS) -> Column:
    latency = _col(latency)
    expr = None
    for bound, label in bands:
        cond = latency < bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("very_slow")


def hour_traffic_peak(hour: Column | str) -> Column:
    hour = _col(hour)
    return (
        F.when(hour.between(*BUSINESS_HOURS), "business_hours")
        .when(hour.between(*EVENING_HOURS), "evening")
        .otherwise("off_hours")
    )


def log_level(status: Column | str) -> Column:
    """Dashboard level: ERROR from 500, WARN from 400, else INFO (NULL status too)."""
    status = _col(status)
    return F.when(status >= 500, "ERROR").when(status >= 400, "WARN").otherwise("INFO")
