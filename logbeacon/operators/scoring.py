"""Per-request anomaly scores: a rule ladder and a three-cluster model.

Both scorers are column expressions, so they run inside the scan's
whole-stage code generation on batch and streaming input alike.  The model's
parameters are three centres of three values: they are read once on the
driver (a size fixed by the model, not the data) and inlined as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The rule ladder, tested top to bottom; the first true test decides.
# (status at least / latency above, score, type)
RULE_LADDER = (
    ("status_code", 500, 0.9, "CRITICAL_ERROR"),
    ("response_time", 2000, 0.8, "VERY_SLOW_RESPONSE"),
    ("response_time", 1000, 0.6, "SLOW_RESPONSE"),
    ("status_code", 400, 0.5, "ERROR"),
    ("response_time", 500, 0.3, "MEDIUM_RESPONSE"),
)
NORMAL_SCORE, NORMAL_TYPE = 0.1, "NORMAL"

# A rule score above 0.5 is an anomaly; a model score above 0.7 is.
RULE_ANOMALY_ABOVE = 0.5
MODEL_ANOMALY_ABOVE = 0.7

# Confidence bands: above 0.8 high, above 0.5 medium, else low.
HIGH_CONFIDENCE_ABOVE = 0.8
MEDIUM_CONFIDENCE_ABOVE = 0.5

# Model risk by cluster size rank (0 = largest cluster): score and type.
RISK_BY_RANK = ((0.1, "NORMAL"), (0.5, "MEDIUM_RISK"), (0.9, "HIGH_RISK"))

# Model features, in the order of the centre vectors.
MODEL_FEATURES = ("response_time", "status_code", "bytes_sent")

# Values that stand in for a missing score field.
SCORE_DEFAULTS = {"is_anomaly": False, "anomaly_score": 0.1, "ml_confidence": "low", "anomaly_type": "NORMAL"}

SCORE_OUTPUT = ["anomaly_score", "is_anomaly", "ml_confidence", "anomaly_type", "detection_method"]


def confidence_band(score: Column) -> Column:
    return (
        F.when(score > HIGH_CONFIDENCE_ABOVE, "high")
        .when(score > MEDIUM_CONFIDENCE_ABOVE, "medium")
        .otherwise("low")
    )


def _rule_test(column: str, bound: int) -> Column:
    c = F.col(column)
    return (c >= bound) if column == "status_code" else (c > bound)


def rule_scores(logs: DataFrame, ladder=RULE_LADDER) -> DataFrame:
    """Add score, flag, confidence, type and method from the rule ladder.

    A NULL status or latency fails its tests, so such a row falls through to
    the later rungs and finally to NORMAL.
    """
    score = type_ = None
    for column, bound, s, t in ladder:
        test = _rule_test(column, bound)
        score = F.when(test, F.lit(s)) if score is None else score.when(test, F.lit(s))
        type_ = F.when(test, F.lit(t)) if type_ is None else type_.when(test, F.lit(t))
    score = score.otherwise(F.lit(NORMAL_SCORE))
    type_ = type_.otherwise(F.lit(NORMAL_TYPE))
    return logs.withColumns(
        {
            "anomaly_score": score,
            "is_anomaly": score > RULE_ANOMALY_ABOVE,
            "ml_confidence": confidence_band(score),
            "anomaly_type": type_,
            "detection_method": F.lit("RULE_BASED"),
        }
    )


@dataclass(frozen=True)
class ClusterModel:
    """A saved three-cluster model: centres in scaled units plus scaling.

    ``cluster_ids`` are the stored ids; ``train_rows`` their training sizes,
    which rank the clusters into risk levels independently of the ids.
    """

    version: int
    cluster_ids: tuple[int, ...]
    centres: tuple[tuple[float, ...], ...]
    feature_scale: tuple[float, ...]
    feature_mean: tuple[float, ...]
    train_rows: tuple[int, ...]

    def risk_rank(self) -> dict[int, int]:
        """Cluster id -> rank by training size, largest first, ties to the lower id."""
        order = sorted(zip(self.cluster_ids, self.train_rows), key=lambda p: (-p[1], p[0]))
        return {cid: rank for rank, (cid, _) in enumerate(order)}


def scaled_point(model: ClusterModel, fill_missing: bool = True) -> list[Column]:
    """The feature vector in scaled units; a NULL feature takes the training mean."""
    out = []
    for name, mean, scale in zip(MODEL_FEATURES, model.feature_mean, model.feature_scale):
        value = F.col(name).cast("double")
        if fill_missing:
            value = F.coalesce(value, F.lit(float(mean)))
        # A feature that was constant in training has scale 0 and tells nothing.
        out.append(value / F.lit(float(scale)) if scale else F.lit(0.0))
    return out


def nearest_cluster(point: Sequence[Column], centres, cluster_ids) -> Column:
    """Id of the nearest centre by Euclidean distance; ties go to the lower id."""
    pairs = sorted(zip(cluster_ids, centres))
    dists = []
    for _, centre in pairs:
        d = None
        for x, c in zip(point, centre):
            term = (x - F.lit(float(c))) * (x - F.lit(float(c)))
            d = term if d is None else d + term
        dists.append(d)
    expr = None
    for i, (cid, _) in enumerate(pairs):
        best = F.lit(True)
        for j in range(len(pairs)):
            if j < i:
                best = best & (dists[i] < dists[j])
            elif j > i:
                best = best & (dists[i] <= dists[j])
        expr = F.when(best, F.lit(cid)) if expr is None else expr.when(best, F.lit(cid))
    return expr


def cluster_scores(logs: DataFrame, model: ClusterModel) -> DataFrame:
    """Add the nearest cluster and the risk-ranked score columns (method ML)."""
    cluster = nearest_cluster(scaled_point(model), model.centres, model.cluster_ids)
    ranks = model.risk_rank()
    with_cluster = logs.withColumn("cluster", cluster)
    c = F.col("cluster")
    score = _by_cluster(c, ranks, 0)
    type_ = _by_cluster(c, ranks, 1)
    return with_cluster.withColumns(
        {
            "anomaly_score": score,
            "is_anomaly": score > MODEL_ANOMALY_ABOVE,
            "ml_confidence": confidence_band(score),
            "anomaly_type": type_,
            "detection_method": F.lit("ML"),
        }
    )


def _by_cluster(cluster: Column, ranks: dict[int, int], field: int) -> Column:
    expr = None
    for cid, rank in sorted(ranks.items()):
        value = F.lit(RISK_BY_RANK[rank][field])
        expr = F.when(cluster == cid, value) if expr is None else expr.when(cluster == cid, value)
    return expr


def score_defaults(scored: DataFrame) -> DataFrame:
    """Fill a missing flag, score, confidence or type with false, 0.1, low, NORMAL."""
    return scored.fillna(SCORE_DEFAULTS)


def score_with_fallback(logs: DataFrame, model: ClusterModel | None, use_model: bool = True) -> DataFrame:
    """Score with the model when one is given and wanted, else with the rules.

    The choice is made once, when the plan is built, never per row.
    """
    scored = cluster_scores(logs, model) if (use_model and model is not None) else rule_scores(logs)
    return score_defaults(scored)


def route_by_method(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rule-scored rows and model-scored rows, without feature or cluster columns."""
    clean = scored.drop("cluster", "features", "scaled_features", "prediction")
    return (
        clean.where(F.col("detection_method") == "RULE_BASED"),
        clean.where(F.col("detection_method") == "ML"),
    )
