"""Incidents: runs of minutes in which an endpoint raised alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logbeacon.operators.windows import window_anomalies, windowed_metrics


def incident_report(logs: DataFrame) -> DataFrame:
    """One row per incident: when it began and ended, why, and the traffic it touched.

    Alerts are reduced to one row per endpoint and minute before runs are
    found, so an endpoint's window holds its minutes, not its requests.  The
    traffic is summed per endpoint, minute and address before it meets the
    incidents, which keeps the address count exact and a hot endpoint small.
    """
    alerts = window_anomalies(windowed_metrics(logs)).groupBy("endpoint", F.col("window_start").alias("minute")).agg(
        F.collect_set("anomaly_type").alias("types"), F.max("error_rate").alias("rate")
    )
    order = F.row_number().over(Window.partitionBy("endpoint").orderBy("minute"))
    minutes = alerts.withColumn("run", F.unix_seconds("minute") - 60 * order)
    started = F.min("minute").over(Window.partitionBy("endpoint", "run"))
    minutes = minutes.withColumn("started_at", started)
    incidents = minutes.groupBy("endpoint", "started_at").agg(
        (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("ended_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))).alias("anomaly_types"),
        F.max("rate").alias("worst_error_rate"),
    )
    traffic = logs.where(F.col("timestamp").isNotNull()).groupBy("endpoint", F.date_trunc("minute", "timestamp").alias("minute"), "ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status_code") >= 400).alias("failed"),
        F.sum("response_time").alias("latency"), F.count("response_time").alias("timed"),
    )
    when = minutes.select(F.col("endpoint").alias("at"), F.col("minute").alias("in_minute"), "started_at")
    touched = traffic.join(when, F.col("endpoint").eqNullSafe(F.col("at")) & (F.col("minute") == F.col("in_minute")))
    sums = [F.sum(c).alias(c) for c in ("n", "failed", "latency", "timed")]
    per_address = touched.groupBy("endpoint", "started_at", "ip").agg(*sums)
    totals = per_address.groupBy(F.col("endpoint").alias("at"), F.col("started_at").alias("since")).agg(*sums, F.count("ip").alias("unique_ips"))
    same = F.col("endpoint").eqNullSafe(F.col("at")) & (F.col("started_at") == F.col("since"))
    return incidents.join(totals, same).select(
        "endpoint", "started_at", "ended_at", "anomaly_types", "worst_error_rate",
        F.col("n").alias("requests"), F.col("failed").alias("errors"), "unique_ips",
        F.try_divide("latency", "timed").alias("avg_response_time"),
    )
