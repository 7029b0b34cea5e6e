"""Shopping journeys and daily rhythm: a funnel of stages, and unusual hours per endpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FUNNEL_STAGES = ("/api/v2/catalog", "/api/cart", "/api/checkout")
BASE_DAYS = 7


def checkout_funnel(logs: DataFrame, stages: tuple[str, ...] = FUNNEL_STAGES) -> DataFrame:
    """Sessions per day that reach each stage in turn, and the mean time from the stage before.

    A session reaches a stage at its first request there that is not before
    the stage above.  Each stage is one aggregate over its own requests, so a
    busy session never has to be held or sorted as a whole.
    """
    served = logs.where(
        F.col("timestamp").isNotNull() & F.col("session_id").isNotNull() & ~F.coalesce(F.col("status_code") >= 400, F.lit(False))
    )
    reached = None
    for i, path in enumerate(stages):
        here = served.where(F.col("endpoint").startswith(path)).select("session_id", "timestamp")
        if reached is None:
            reached = here.groupBy("session_id").agg(F.min("timestamp").alias("t0"))
            continue
        before = reached.select("session_id", F.col(f"t{i - 1}").alias("since")).where("since IS NOT NULL")
        first = here.join(before, "session_id").where("timestamp >= since").groupBy("session_id").agg(F.min("timestamp").alias(f"t{i}"))
        reached = reached.join(first, "session_id", "left")
    micros = [F.unix_micros(f"t{i}") for i in range(len(stages))]
    waits = [F.lit(None).cast("double"), *(F.avg((b - a) / 1e6) for a, b in zip(micros, micros[1:]))]
    steps = [
        F.struct(F.lit(i + 1).alias("stage"), F.lit(path).alias("path"), F.count(f"t{i}").alias("sessions"), waits[i].alias("avg_seconds"))
        for i, path in enumerate(stages)
    ]
    days = reached.groupBy(F.to_date("t0").alias("date")).agg(F.count("t0").alias("began"), F.array(*steps).alias("steps"))
    return days.select("date", "began", F.inline("steps")).select(
        "date", "stage", "path", "sessions", (F.col("sessions") / F.col("began")).alias("share"), "avg_seconds"
    )


def seasonal_traffic_shifts(logs: DataFrame, first_date: dt.date, last_date: dt.date, factor: float = 3) -> DataFrame:
    """Hours with far more or far less traffic than the median of the same hour on the seven days before.

    Every hourly count is handed on to the seven days after it, so an hour
    without any request is judged too, and no calendar has to be built.
    """
    start = dt.datetime.combine(first_date, dt.time(), dt.timezone.utc)
    end = dt.datetime.combine(last_date, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
    inside = (F.col("timestamp") >= F.lit(start - dt.timedelta(days=BASE_DAYS))) & (F.col("timestamp") < F.lit(end))
    hours = logs.where(inside).groupBy("endpoint", F.date_trunc("hour", "timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    told = hours.withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(BASE_DAYS)))).select(
        "endpoint", F.timestamp_seconds(F.unix_seconds("hour") + 86_400 * F.col("days")).alias("hour_start"), "days", "n"
    )
    # Days without a request count as zero and sort first.
    past = F.array_sort(F.collect_list(F.when(F.col("days") > 0, F.col("n"))))
    middle = F.get(F.col("past"), F.size("past") - (BASE_DAYS + 1) // 2)
    judged = told.where((F.col("hour_start") >= F.lit(start)) & (F.col("hour_start") < F.lit(end))).groupBy("endpoint", "hour_start").agg(
        F.coalesce(F.max(F.when(F.col("days") == 0, F.col("n"))), F.lit(0)).alias("requests"), past.alias("past")
    )
    shift = F.when(F.col("requests") > factor * F.col("expected"), "SPIKE").when(factor * F.col("requests") < F.col("expected"), "DROP")
    return judged.withColumn("expected", middle).where("expected > 0").select(
        "endpoint", "hour_start", "requests", "expected", shift.alias("shift")
    ).where("shift IS NOT NULL")
