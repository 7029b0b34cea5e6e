"""Detector accuracy against plain Python, and log tables in other formats."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logbeacon.operators import verdicts
from logbeacon.operators.failures import failure_hotspots, join_rare_values
from logbeacon.operators.reviews import detector_accuracy
from logbeacon.operators.scoring import rule_scores
from logbeacon.plans import insights, scoring
from logbeacon.plans.jobs import ENRICHED_TABLE_COLUMNS
from logbeacon.sources import writers
from logbeacon.sources.tables import anomaly_reviews, request_logs


def test_accuracy_matches_plain_python(spark, odd_dir):
    truth = {}
    for r in sorted(anomaly_reviews(spark, odd_dir).collect(), key=lambda r: (r["reviewed_at"], r["review_id"])):
        if r["is_anomaly"] is not None:
            truth[r["log_id"]] = r["is_anomaly"]
    flags = {"RULE_BASED": rule_scores(request_logs(spark, odd_dir)), "ML": scoring.run_cluster_scores(spark, odd_dir)}
    days = {r["log_id"]: r["timestamp"].date() for r in request_logs(spark, odd_dir).where("timestamp IS NOT NULL").collect()}
    want = defaultdict(Counter)
    for method, scored in flags.items():
        for log_id, flag in {r["log_id"]: bool(r["is_anomaly"]) for r in scored.select("log_id", "is_anomaly").collect()}.items():
            if log_id in truth and log_id in days:
                want[days[log_id], method][flag, truth[log_id]] += 1
    got = {(r["date"], r["detection_method"]): r for r in insights.run_detector_accuracy(spark, odd_dir).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    for key, counts in want.items():
        tp, fp, fn = counts[True, True], counts[True, False], counts[False, True]
        r = got[key]
        assert (r["reviewed"], r["true_positives"], r["false_positives"], r["false_negatives"]) == (counts.total(), tp, fp, fn)
        assert r["f1"] == (pytest.approx(2 * tp / (2 * tp + fp + fn)) if tp + fp + fn else None)


@pytest.mark.parametrize("target_format", ["orc", "json"])
def test_converted_table_holds_the_same_rows(spark, odd_dir, scratch, target_format):
    got = insights.run_convert_log_table(spark, odd_dir, target_format=target_format, root=f"{scratch}/t")
    source = writers.read_table(spark, f"{scratch}/t/source").select(*ENRICHED_TABLE_COLUMNS)
    assert got.count() == source.count() > 0
    assert got.exceptAll(source).isEmpty()
    assert [(f.name, f.dataType) for f in got.schema] == [(f.name, f.dataType) for f in source.schema]


def test_format_that_changes_values_fails(spark, scratch):
    # A line break inside a text ends the row in CSV.
    rows = spark.sql("SELECT 'one\\ntwo' AS endpoint, DATE'2026-03-01' AS date, 5 AS hour")
    writers.write_partitioned(rows, f"{scratch}/t")
    with pytest.raises(RuntimeError, match="differs"):
        writers.convert_table(spark, f"{scratch}/t", f"{scratch}/csv", "parquet", "csv")


def test_missing_format_is_refused_first(spark, small_dir, scratch, tmp_path):
    with pytest.raises(ValueError):
        insights.run_convert_log_table(spark, small_dir, target_format="nosuchformat", root=f"{scratch}/t")
    assert not any(tmp_path.iterdir())


def test_classifier_beats_the_rules_on_later_requests(spark, odd_dir, scratch):
    split = dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc)
    logs = request_logs(spark, odd_dir).where("timestamp IS NOT NULL").distinct()
    # An earlier save is replaced.
    insights.run_train_request_classifier(spark, odd_dir, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc), f"{scratch}/c")
    learned = insights.run_train_request_classifier(spark, odd_dir, split, f"{scratch}/c").cache()
    assert learned.count() == learned.select("log_id").distinct().count() == logs.count()
    assert learned.where("anomaly_score NOT BETWEEN 0 AND 1 OR is_anomaly <> (anomaly_score > 0.5)").isEmpty()
    columns = ("log_id", "timestamp", "is_anomaly", "detection_method")
    both = rule_scores(logs).select(*columns).union(
        learned.join(logs.select("log_id", "timestamp"), "log_id").withColumn("detection_method", F.lit("LEARNED")).select(*columns)
    )
    days = detector_accuracy(both.where(F.col("timestamp") >= F.lit(split)), anomaly_reviews(spark, odd_dir))
    sums = days.groupBy("detection_method").agg(*(F.sum(f"{c}_positives").alias(c) for c in ("true", "false")), F.sum("false_negatives").alias("missed"))
    f1 = {r["detection_method"]: 2 * r["true"] / (2 * r["true"] + r["false"] + r["missed"]) for r in sums.collect()}
    assert f1["LEARNED"] > 0.7 > f1["RULE_BASED"]


@pytest.mark.parametrize("verdict", [True, False, None])
def test_classifier_repeats_the_only_verdict_it_knows(spark, small_dir, verdict):
    """One verdict for all gives that verdict; no verdict at all gives normal."""
    features = verdicts.request_features(request_logs(spark, small_dir).where("timestamp IS NOT NULL").distinct())
    reviews = anomaly_reviews(spark, small_dir).withColumn("is_anomaly", F.lit(verdict).cast("boolean"))
    classifier = verdicts.train_classifier(features, reviews, dt.datetime(2026, 3, 11, tzinfo=dt.timezone.utc))
    got = verdicts.classify(features, classifier).select("anomaly_score", "is_anomaly").distinct().collect()
    assert [tuple(r) for r in got] == [(float(verdict or 0), bool(verdict))]


def test_values_with_few_failures_are_counted_together(spark):
    hour = dt.datetime(2026, 3, 1, 7, tzinfo=dt.timezone.utc)
    # Per address and endpoint: requests and failures of one hour; NULL is a value like others.
    quiet = [(hour, f"/page/{i}", "GET", "agent", f"198.51.100.{i}", 1, i % 2) for i in range(200)]
    failing = [(hour, None, "GET", "agent", "192.0.2.1", 9, 9), (hour, "/page/1", "GET", "agent", None, 9, 9)]
    alike = spark.createDataFrame(quiet + failing, "hour_start timestamp, endpoint string, method string, user_agent string, ip string, n long, f long")
    got = {(r["endpoint"], r["ip"]): (r["n"], r["f"]) for r in join_rare_values(alike, 5).select("endpoint", "ip", "n", "f").collect()}
    assert got == {(None, None): (199, 99), (("/page/1",), None): (1, 1), ((None,), ("192.0.2.1",)): (9, 9), (("/page/1",), (None,)): (9, 9)}
    logs = alike.selectExpr("*", "explode(sequence(1, n)) AS k").selectExpr("hour_start AS timestamp", "endpoint", "method", "user_agent", "ip", "IF(k <= f, 500, 200) AS status_code")
    found = {(r["attributes"], r["endpoint"], r["ip"], r["requests"], r["failures"]) for r in failure_hotspots(logs, limit=2).collect()}
    assert found == {("endpoint", None, None, 9, 9), ("endpoint", "/page/1", None, 10, 10), ("ip", None, "192.0.2.1", 9, 9), ("ip", None, None, 9, 9)}
