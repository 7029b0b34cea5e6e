"""Session helpers shared by every job.

The caller owns the SparkSession.  Jobs only pin the SQL time zone to UTC
(calendar parts and minute buckets are defined in UTC) and place their
checkpoints and intermediate tables under ``spark.checkpoint.dir``, the
shared folder the cluster names for that purpose.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Evaluate time-zone-aware expressions (hour, date, date_format) in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, rewritten tables and lineage cuts go here, never to
    a machine-local temporary folder, so that they survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/logbeacon/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where one intermediate result feeds several branches, so it is
    computed once and survives a lost executor without recomputation.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/logbeacon/checkpoints")
    return df.checkpoint(eager=True)
