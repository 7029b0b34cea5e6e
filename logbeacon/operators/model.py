"""The three-cluster anomaly model: features, training, saving and loading.

A model is a small table with one row per cluster: ``model_version``,
``cluster_id``, ``centre`` (scaled units), ``feature_scale``,
``feature_mean``, ``train_rows`` and ``trained_at``.  Scoring inlines those
nine numbers as literals (see ``scoring.cluster_scores``), so it needs no
model object on the executors and no Python in the row path.

Training counts how many rows share each combination of features, fits
MLlib's K-means (k-means|| starts from seed 42 on) to the scaled combinations,
weighted by those counts, keeps the closest fit and then runs exact Lloyd
steps as DataFrame aggregates until the assignment no longer changes, so every
centre is the mean of the rows nearest to it.  Clusters are then numbered by size, largest first.
"""

from __future__ import annotations

import datetime as dt
import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.operators.scoring import MODEL_FEATURES, ClusterModel, nearest_cluster

log = logging.getLogger(__name__)

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_version", T.IntegerType(), True),
        T.StructField("cluster_id", T.IntegerType(), True),
        T.StructField("centre", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("feature_scale", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("feature_mean", T.ArrayType(T.DoubleType(), True), True),
        T.StructField("train_rows", T.LongType(), True),
        T.StructField("trained_at", T.TimestampType(), True),
    ]
)
MODEL_COLUMNS = [f.name for f in MODEL_SCHEMA.fields]
N_CLUSTERS = 3
SEED = 42
#: Few starts find the best clusters, so several are tried for a few passes and the closest fit goes on.
N_STARTS = 5
START_PASSES = 8


class TrainingError(RuntimeError):
    """Training could not produce a model; raised, never swallowed."""


def training_rows(logs: DataFrame) -> DataFrame:
    """Timed rows with all three features present, repeats included."""
    cond = F.col("timestamp").isNotNull()
    for name in MODEL_FEATURES:
        cond = cond & F.col(name).isNotNull()
    return logs.where(cond)


def _scaled(name: str, scale: Column) -> Column:
    return F.when(scale == 0, F.lit(0.0)).otherwise(F.try_divide(F.col(name).cast("double"), scale))


def scaled_features(logs: DataFrame) -> DataFrame:
    """Each feature divided by its sample standard deviation over training rows.

    The three deviations come from one aggregate (one row, read on the
    driver) and are inlined as literals; rows are not centred.  A zero
    deviation gives 0.
    """
    rows = training_rows(logs)
    stats = rows.agg(*[F.stddev_samp(F.col(n).cast("double")).alias(n) for n in MODEL_FEATURES]).first()
    names = ("scaled_latency", "scaled_status", "scaled_bytes")
    scales = [F.lit(stats[n]).cast("double") for n in MODEL_FEATURES]
    return rows.select("log_id", *[_scaled(n, s).alias(out) for n, s, out in zip(MODEL_FEATURES, scales, names)])


def model_frame(spark: SparkSession, model: ClusterModel, trained_at: dt.datetime | None = None) -> DataFrame:
    """The model as its table of three rows."""
    when = trained_at or dt.datetime.now(dt.timezone.utc)
    rows = [
        (model.version, cid, list(map(float, c)), list(map(float, model.feature_scale)),
         list(map(float, model.feature_mean)), int(n), when)
        for cid, c, n in zip(model.cluster_ids, model.centres, model.train_rows)
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(spark: SparkSession, model: ClusterModel, path: str, trained_at: dt.datetime | None = None) -> None:
    """Write the model to ``path``, replacing an earlier save there."""
    model_frame(spark, model, trained_at).coalesce(1).write.mode("overwrite").parquet(path)


def usable_versions(centres: DataFrame) -> DataFrame:
    """Versions with three clusters whose three vectors all hold three values."""

    def complete(c: str) -> Column:
        return (F.size(c) == 3) & F.forall(c, lambda x: x.isNotNull())

    ok = F.coalesce(complete("centre") & complete("feature_scale") & complete("feature_mean"), F.lit(False))
    per_version = centres.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cluster_id").alias("clusters"),
        F.min(ok.cast("int")).alias("ok"),
    )
    return per_version.where(
        (F.col("rows") == N_CLUSTERS) & (F.col("clusters") == N_CLUSTERS) & (F.col("ok") == 1)
    ).select("model_version")


def model_from_rows(rows) -> ClusterModel:
    rows = sorted(rows, key=lambda r: r["cluster_id"])
    return ClusterModel(
        version=int(rows[0]["model_version"]),
        cluster_ids=tuple(int(r["cluster_id"]) for r in rows),
        centres=tuple(tuple(float(x) for x in r["centre"]) for r in rows),
        feature_scale=tuple(float(x) for x in rows[0]["feature_scale"]),
        feature_mean=tuple(float(x) for x in rows[0]["feature_mean"]),
        train_rows=tuple(int(r["train_rows"]) for r in rows),
    )


def choose_model(centres: DataFrame, version: int | None = None) -> ClusterModel | None:
    """The requested version, or the newest usable one; None when it is not usable.

    Only the chosen version's three rows reach the driver.
    """
    usable = usable_versions(centres)
    if version is None:
        newest = usable.agg(F.max("model_version")).first()[0]
        if newest is None:
            log.warning("no usable model version found")
            return None
        version = newest
    elif usable.where(F.col("model_version") == version).isEmpty():
        log.warning("model version %s is missing or damaged", version)
        return None
    rows = centres.where(F.col("model_version") == version).collect()
    return model_from_rows(rows)


def load_model(spark: SparkSession, path: str, version: int | None = None) -> ClusterModel | None:
    """Load a saved model; a missing or damaged save is reported and gives None."""
    try:
        centres = spark.read.schema(MODEL_SCHEMA).parquet(path)
        return choose_model(centres, version)
    except (PySparkException, Py4JJavaError) as exc:
        log.warning("could not load the model at %s: %s", path, exc)
        return None


def weighted_points(logs: DataFrame) -> DataFrame:
    """The distinct feature triples of the training rows, with the number of rows that have each as ``n``."""
    return training_rows(logs).groupBy(*[F.col(n).cast("double").alias(n) for n in MODEL_FEATURES]).agg(F.count(F.lit(1)).alias("n"))


def _weighted_means(values: list[Column]) -> list[Column]:
    return [F.try_divide(F.sum(v * F.col("n")), F.sum("n")).alias(f"m{i}") for i, v in enumerate(values)]


def _means_and_deviations(points: DataFrame) -> tuple[int, list[float], list[float]]:
    """Rows, and the mean and sample standard deviation of each feature over them."""
    first = points.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), *_weighted_means([F.col(c) for c in MODEL_FEATURES])).first()
    rows, means = first["rows"], [first[f"m{i}"] for i in range(len(MODEL_FEATURES))]
    if rows < 2:
        return rows, means, [0.0] * len(means)
    # Squares of distances from the mean, known by now, lose no digits to its size.
    spread = points.agg(*_weighted_means([(F.col(c) - m) * (F.col(c) - m) for c, m in zip(MODEL_FEATURES, means)])).first()
    return rows, means, [(v * rows / (rows - 1)) ** 0.5 for v in spread]


def _lloyd_step(points: DataFrame, centres):
    """Assign points to the nearest centre and return (means, counts) per cluster."""
    ids = list(range(len(centres)))
    at = [F.col("point")[i] for i in range(len(MODEL_FEATURES))]
    stats = (
        points.select(vector_to_array("features").alias("point"), "n")
        .withColumn("cluster", nearest_cluster(at, centres, ids))
        .groupBy("cluster")
        .agg(F.sum("n").alias("rows"), *_weighted_means(at))
        .collect()
    )
    by_id = {r["cluster"]: r for r in stats}
    if len(by_id) != len(centres):
        raise TrainingError(f"K-means left an empty cluster ({len(by_id)} of {len(centres)} used)")
    means = [tuple(by_id[i][f"m{j}"] for j in range(len(MODEL_FEATURES))) for i in ids]
    counts = [int(by_id[i]["rows"]) for i in ids]
    return means, counts


def train_cluster_model(
    logs: DataFrame,
    version: int,
    k: int = N_CLUSTERS,
    seed: int = SEED,
    max_refinements: int = 1000,
    tolerance: float = 1e-9,
) -> ClusterModel:
    """Fit the model on the whole table and rank its clusters by size.

    The log is read once: rows with equal features become one point with a
    weight.  The points are persisted for the iterations (recomputed from
    the scan if an executor is lost); each Lloyd step is one aggregate
    with three groups, combined map-side before a tiny shuffle.
    """
    distinct = weighted_points(logs).persist()
    points = None
    try:
        rows, mean, scale = _means_and_deviations(distinct)
        if rows < k:
            raise TrainingError(f"need at least {k} complete rows to train, found {rows}")
        scaled = distinct.select("n", *[_scaled(n, F.lit(s)).alias(f"x{i}") for i, (n, s) in enumerate(zip(MODEL_FEATURES, scale))])
        # One cached column serves both MLlib and the exact Lloyd steps; MLlib
        # does not cache it again.
        inputs = [f"x{i}" for i in range(len(MODEL_FEATURES))]
        points = VectorAssembler(inputCols=inputs, outputCol="features").transform(scaled).select("features", "n").persist()
        starts = [
            KMeans(k=k, seed=seed + i, maxIter=START_PASSES, featuresCol="features", weightCol="n").fit(points) for i in range(N_STARTS)
        ]
        fitted = min(starts, key=lambda start: start.summary.trainingCost)
        centres = [tuple(float(v) for v in c) for c in fitted.clusterCenters()]
        if len(centres) != k:
            raise TrainingError(f"K-means returned {len(centres)} centres, wanted {k}")
        counts = None
        for _ in range(max_refinements):
            means, counts = _lloyd_step(points, centres)
            shift = max(abs(a - b) / max(abs(b), 1e-12) for c, m in zip(centres, means) for a, b in zip(c, m))
            centres = means
            if shift <= tolerance:
                break
        else:
            raise TrainingError(f"K-means still moved its centres after {max_refinements} refinements")
        means, counts = _lloyd_step(points, centres)
        centres = means
    finally:
        distinct.unpersist()
        if points is not None:
            points.unpersist()
    order = sorted(range(k), key=lambda i: (-counts[i], centres[i][0]))
    return ClusterModel(
        version=version,
        cluster_ids=tuple(range(k)),
        centres=tuple(centres[i] for i in order),
        feature_scale=tuple(scale),
        feature_mean=tuple(mean),
        train_rows=tuple(counts[i] for i in order),
    )
