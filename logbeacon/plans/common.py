"""Defaults shared by the runnable jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from logbeacon.session import use_utc

# Default report moment: the last microsecond of the logged period
# (2026-03-01 to 2026-03-15 UTC), so reports cover its final days.
REPORT_AS_OF = dt.datetime(2026, 3, 14, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on."""
    use_utc(spark)
