"""Jobs of the anomaly model: features, scoring, training and model storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.operators import model as M
from logbeacon.operators.enrich import timed_logs
from logbeacon.operators.scoring import cluster_scores, rule_scores, score_with_fallback
from logbeacon.plans.common import prepare
from logbeacon.session import fresh_dir
from logbeacon.sources.tables import model_centres, request_logs

SCORE_COLUMNS = ["anomaly_score", "is_anomaly", "ml_confidence", "anomaly_type", "detection_method"]


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return timed_logs(request_logs(spark, data_dir))


def run_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return M.scaled_features(request_logs(spark, data_dir))


def _saved_model(spark: SparkSession, data_dir: str, version: int | None):
    return M.choose_model(model_centres(spark, data_dir), version)


def run_cluster_scores(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Score every timed request with the newest usable saved model."""
    logs = _timed(spark, data_dir)
    model = _saved_model(spark, data_dir, model_version)
    if model is None:
        raise ValueError(f"model version {model_version} is not usable")
    return cluster_scores(logs, model).select("log_id", "cluster", *SCORE_COLUMNS)


def run_score_with_fallback(
    spark: SparkSession, data_dir: str, use_model: bool = True, model_version: int | None = None
) -> DataFrame:
    """Model scores when a usable model exists, rule scores otherwise; chosen once."""
    logs = _timed(spark, data_dir)
    model = _saved_model(spark, data_dir, model_version) if use_model else None
    return score_with_fallback(logs, model, use_model).select("log_id", *SCORE_COLUMNS)


def run_rule_model_crosstab(spark: SparkSession, data_dir: str, model_version: int | None = None) -> DataFrame:
    """Requests per (rule type, model type) pair and how many both flag."""
    logs = _timed(spark, data_dir)
    model = _saved_model(spark, data_dir, model_version)
    if model is None:
        raise ValueError(f"model version {model_version} is not usable")
    ruled = rule_scores(logs).select(
        "*", F.col("anomaly_type").alias("rule_type"), F.col("is_anomaly").alias("rule_flag")
    ).drop(*SCORE_COLUMNS)
    both = cluster_scores(ruled, model)
    return both.groupBy("rule_type", F.col("anomaly_type").alias("model_type")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("rule_flag") & F.col("is_anomaly")).alias("both_flagged"),
    )


def _next_version(spark: SparkSession, data_dir: str) -> int:
    newest = model_centres(spark, data_dir).agg(F.max("model_version")).first()[0]
    return 1 + (newest or 0)


def run_train_anomaly_model(
    spark: SparkSession, data_dir: str, model_version: int | None = None, output: str | None = None
) -> DataFrame:
    """Train on the whole request log, save the model, and return the saved rows."""
    logs = _timed(spark, data_dir)
    version = model_version if model_version is not None else _next_version(spark, data_dir)
    model = M.train_cluster_model(logs, version)
    path = output or fresh_dir(spark, "model")
    M.save_model(spark, model, path)
    return spark.read.schema(M.MODEL_SCHEMA).parquet(path).select(
        "model_version", "cluster_id", "centre", "feature_scale", "feature_mean", "train_rows"
    )


def run_model_roundtrip(
    spark: SparkSession, data_dir: str, model_version: int | None = None, output: str | None = None
) -> DataFrame:
    """Save a stored model version and load it back; an unusable version gives no rows."""
    prepare(spark)
    path = output or fresh_dir(spark, "model")
    chosen = _saved_model(spark, data_dir, model_version)
    loaded = None
    if chosen is not None:
        M.save_model(spark, chosen, path)
        loaded = M.load_model(spark, path)
    if loaded is None:
        return spark.createDataFrame([], M.MODEL_SCHEMA).drop("trained_at")
    return M.model_frame(spark, loaded).drop("trained_at")


def run_retrain_and_rescore(
    spark: SparkSession, data_dir: str, model_version: int | None = None, output: str | None = None
) -> DataFrame:
    """Retrain on the whole log, save, reload the saved model and score every request."""
    logs = _timed(spark, data_dir)
    version = model_version if model_version is not None else _next_version(spark, data_dir)
    path = output or fresh_dir(spark, "model")
    M.save_model(spark, M.train_cluster_model(logs, version), path)
    model = M.load_model(spark, path)
    if model is None:
        raise M.TrainingError(f"the model saved at {path} could not be loaded")
    return cluster_scores(logs, model).select("log_id", "cluster", *SCORE_COLUMNS)
