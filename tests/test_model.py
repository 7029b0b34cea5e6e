"""The anomaly model: planted clusters, fixed point, ranking, storage and scoring."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from logbeacon.operators import model as M
from logbeacon.operators.scoring import ClusterModel, cluster_scores, score_with_fallback
from logbeacon.schema import REQUEST_LOG_SCHEMA
from logbeacon.sources.tables import model_centres, request_logs

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def planted(spark):
    """Three made-up traffic shapes of different sizes, plus rows missing a feature."""
    rng = random.Random(7)
    rows, i = [], 0
    for n, (lat, status, size) in ((600, (100, 200, 2000)), (300, (3000, 200, 2000)), (100, (120, 503, 40000))):
        for _ in range(n):
            rows.append((i, T0, None, None, None, status, int(rng.gauss(lat, lat * 0.05)), None, None, None,
                         int(rng.gauss(size, size * 0.05)), None, None, T0))
            i += 1
    rows.append((i, T0, None, None, None, None, 100, None, None, None, 2000, None, None, T0))
    rows.append((i + 1, None, None, None, None, 200, 100, None, None, None, 2000, None, None, T0))
    return spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)


def test_training_recovers_planted_clusters_at_a_fixed_point(spark):
    logs = planted(spark)
    model = M.train_cluster_model(logs, version=7)
    assert model.train_rows == (600, 300, 100)
    pts = np.array([(r["response_time"], r["status_code"], r["bytes_sent"]) for r in M.training_rows(logs).collect()], float)
    scale = pts.std(axis=0, ddof=1)
    assert np.allclose(scale, model.feature_scale, rtol=1e-9)
    x = pts / scale
    centres = np.array(model.centres)
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    for k in range(3):
        assert (assign == k).sum() == model.train_rows[k]
        assert np.allclose(x[assign == k].mean(axis=0), centres[k], rtol=1e-6)
    assert math.isclose(model.feature_mean[0], pts[:, 0].mean(), rel_tol=1e-12)


def test_repeated_rows_weigh_as_often_as_they_occur(spark):
    # Three made-up requests, of which each pass reads one point, however often they were logged.
    kinds = spark.createDataFrame([(100, 200, 2000, 700), (3000, 200, 2000, 200), (120, 503, 40000, 100)], "t int, s int, b int, n int")
    logs = kinds.selectExpr("TIMESTAMP'2026-03-01' AS timestamp", "t AS response_time", "s AS status_code", "b AS bytes_sent", "explode(sequence(1, n))")
    assert M.weighted_points(logs).count() == 3
    model = M.train_cluster_model(logs, version=1)
    assert model.train_rows == (700, 200, 100)
    raw = np.repeat([[100, 200, 2000], [3000, 200, 2000], [120, 503, 40000]], [700, 200, 100], axis=0).astype(float)
    assert np.allclose(model.feature_mean, raw.mean(axis=0), rtol=1e-12)
    assert np.allclose(model.feature_scale, raw.std(axis=0, ddof=1), rtol=1e-12)
    assert np.allclose(model.centres, raw[[0, 700, 900]] / raw.std(axis=0, ddof=1), rtol=1e-9)


def test_too_few_rows_fail_loudly(spark):
    rows = spark.createDataFrame([], REQUEST_LOG_SCHEMA)
    with pytest.raises(M.TrainingError, match="found 0"):
        M.train_cluster_model(rows, version=1)


def test_risk_follows_size_not_cluster_ids(spark):
    logs = planted(spark)
    model = M.train_cluster_model(logs, version=1)
    # The same centres stored under shuffled ids score the same rows the same way.
    shuffled = ClusterModel(1, (2, 0, 1), model.centres, model.feature_scale, model.feature_mean, model.train_rows)
    a = {r["log_id"]: r["anomaly_type"] for r in cluster_scores(logs, model).collect()}
    b = {r["log_id"]: r["anomaly_type"] for r in cluster_scores(logs, shuffled).collect()}
    assert a == b
    assert sum(t == "HIGH_RISK" for t in a.values()) == 100


def test_save_load_round_trip_and_damaged_versions(spark, sf_dir, scratch):
    centres = model_centres(spark, sf_dir)
    newest = M.choose_model(centres)
    assert newest is not None and newest.version == 2
    assert M.choose_model(centres, 3) is None
    assert M.choose_model(centres, 99) is None
    path = f"{scratch}/model"
    M.save_model(spark, newest, path)
    M.save_model(spark, newest, path)
    assert M.load_model(spark, path) == newest
    assert M.load_model(spark, f"{scratch}/missing") is None


def test_fallback_uses_rules_for_a_damaged_model(spark, sf_dir):
    logs = request_logs(spark, sf_dir).where("timestamp IS NOT NULL")
    damaged = M.choose_model(model_centres(spark, sf_dir), 3)
    methods = {r[0] for r in score_with_fallback(logs, damaged).select("detection_method").distinct().collect()}
    assert methods == {"RULE_BASED"}
    model = M.choose_model(model_centres(spark, sf_dir))
    methods = {r[0] for r in score_with_fallback(logs, model, use_model=False).select("detection_method").distinct().collect()}
    assert methods == {"RULE_BASED"}


def test_scores_match_numpy_nearest_centre(spark, odd_dir):
    logs = request_logs(spark, odd_dir).where("timestamp IS NOT NULL")
    model = M.choose_model(model_centres(spark, odd_dir))
    got = cluster_scores(logs, model).select("response_time", "status_code", "bytes_sent", "cluster", "anomaly_type").collect()
    c = np.array(model.centres)
    ranks = model.risk_rank()
    for r in got[:3000]:
        x = np.array([
            r["response_time"] if r["response_time"] is not None else model.feature_mean[0],
            r["status_code"] if r["status_code"] is not None else model.feature_mean[1],
            r["bytes_sent"] if r["bytes_sent"] is not None else model.feature_mean[2],
        ], float) / np.array(model.feature_scale)
        d = ((c - x) ** 2).sum(axis=1)
        k = int(np.argmin(d))
        assert r["cluster"] == model.cluster_ids[k]
        assert r["anomaly_type"] == ("NORMAL", "MEDIUM_RISK", "HIGH_RISK")[ranks[r["cluster"]]]
