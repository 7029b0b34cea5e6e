"""A classifier of requests that learns from human verdicts what an anomaly looks like.

Each request is described by its own latency, status, size and kind of client,
and by what went on around it in the same minute: how busy its client and its
route were, and what share of the route's requests failed.  A random forest
averages the verdicts of alike requests, which gives a probability.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeacon.operators.reviews import deciding_reviews
from logbeacon.operators.traffic import AGENT_FAMILIES, agent_family, endpoint_template

FEATURES = [
    "response_time", "status_code", "bytes_sent", *(family for family, _ in AGENT_FAMILIES),
    "client_requests", "route_requests", "route_errors", "route_latency",
]
ANOMALY_ABOVE = 0.5
TREES, DEPTH, SEED = 20, 8, 42


def request_features(logs: DataFrame) -> DataFrame:
    """``log_id``, ``timestamp`` and the features of each request; a missing number reads -1."""
    family = agent_family(F.col("user_agent"))
    rows = logs.select(
        "log_id", "timestamp", "response_time", "status_code", "bytes_sent",
        *((family == name).cast("int").alias(name) for name, _ in AGENT_FAMILIES),
        F.date_trunc("minute", "timestamp").alias("minute"),
        F.coalesce("ip", F.lit("")).alias("client"),
        F.coalesce(endpoint_template(F.col("endpoint")), F.lit("")).alias("route"),
    )
    clients = rows.groupBy("minute", "client").agg(F.count(F.lit(1)).alias("client_requests"))
    routes = rows.groupBy("minute", "route").agg(
        F.count(F.lit(1)).alias("route_requests"),
        F.avg((F.col("status_code") >= 400).cast("int")).alias("route_errors"),
        F.avg("response_time").alias("route_latency"),
    )
    joined = rows.join(clients, ["minute", "client"]).join(routes, ["minute", "route"])
    return joined.select("log_id", "timestamp", *(F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in FEATURES))


def train_classifier(features: DataFrame, reviews: DataFrame, split: dt.datetime) -> PipelineModel:
    """Fit the forest on the requests before ``split`` that have a verdict.

    Without any such request nothing is known to be anomalous, and the
    classifier calls every request normal.
    """
    known = features.where(F.col("timestamp") < F.lit(split)).join(deciding_reviews(reviews), "log_id")
    known = known.select(*FEATURES, F.col("truth").cast("double").alias("truth"))
    if known.isEmpty():
        known = features.sparkSession.createDataFrame([(0.0,) * len(known.columns)], known.schema)
    forest = RandomForestRegressor(featuresCol="features", labelCol="truth", numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(known)


def classify(features: DataFrame, classifier: PipelineModel) -> DataFrame:
    """Probability that each request is anomalous, and the verdict."""
    return classifier.transform(features).select(
        "log_id", F.col("prediction").alias("anomaly_score"), (F.col("prediction") > ANOMALY_ABOVE).alias("is_anomaly")
    )
