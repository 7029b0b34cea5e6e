"""Human verdicts on requests: detector accuracy and latency limits learned from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOW_KIND = "slow_response"


def deciding_reviews(reviews: DataFrame) -> DataFrame:
    """The latest decided verdict on each request: ``log_id``, ``truth`` and ``kind``."""
    latest = F.max_by(F.struct("is_anomaly", "kind"), F.struct("reviewed_at", "review_id"))
    decided = reviews.where(F.col("is_anomaly").isNotNull()).groupBy("log_id").agg(latest.alias("last"))
    return decided.select("log_id", F.col("last.is_anomaly").alias("truth"), F.col("last.kind").alias("kind"))


def _rates(tp: Column, fp: Column, fn: Column) -> list[Column]:
    return [
        F.try_divide(tp, tp + fp).alias("precision"), F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def detector_accuracy(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hits and misses per day and detection method.

    ``scored`` has one row per request and method, with ``timestamp``,
    ``is_anomaly`` and ``detection_method``.
    """
    judged = scored.join(deciding_reviews(reviews), "log_id")
    flagged, truth = F.coalesce("is_anomaly", F.lit(False)), F.col("truth")
    counts = judged.groupBy(F.to_date("timestamp").alias("date"), "detection_method").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.count_if(flagged & truth).alias("true_positives"),
        F.count_if(flagged & ~truth).alias("false_positives"),
        F.count_if(~flagged & truth).alias("false_negatives"),
    )
    return counts.select("*", *_rates(*map(F.col, ("true_positives", "false_positives", "false_negatives"))))


def latency_thresholds(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per HTTP method, the latency limit that best separates slow requests from the others.

    Requests are counted per latency value first, so each method's running
    sums go over distinct latencies only.  Among equal f1 the smallest limit
    is taken; equal fractions are equal as doubles.
    """
    slow = F.col("truth") & F.coalesce(F.col("kind") == SLOW_KIND, F.lit(False))
    judged = logs.where(F.col("response_time").isNotNull()).join(deciding_reviews(reviews), "log_id")
    values = judged.groupBy("method", F.col("response_time").alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(slow).alias("slow_n")
    )
    method = Window.partitionBy("method")
    above = method.orderBy(F.desc("threshold")).rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    tried = values.select(
        "method", "threshold", F.sum("n").over(method).alias("reviewed"), F.sum("slow_n").over(method).alias("slow"),
        F.coalesce(F.sum("slow_n").over(above), none).alias("tp"), F.coalesce(F.sum("n").over(above), none).alias("flagged"),
    ).where("slow > 0")
    tried = tried.select("method", "threshold", "reviewed", "slow", *_rates(F.col("tp"), F.col("flagged") - F.col("tp"), F.col("slow") - F.col("tp")))
    best = F.max_by(F.struct("threshold", "reviewed", "slow", "precision", "recall", "f1"), F.struct("f1", -F.col("threshold")))
    return tried.groupBy("method").agg(best.alias("best")).select("method", "best.*")
