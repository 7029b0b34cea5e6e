"""Nightly upkeep of a stored log table: merge small files only where they gathered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logbeacon.operators.layout import CLUSTER_COLUMNS
from logbeacon.schema import PARTITION_COLUMNS
from logbeacon.session import cut_lineage
from logbeacon.streaming.hours import hour_files, merge_hours, next_batch

SMALL_FILE = 128 << 20
#: Merged files are so many times larger than a small one, so that none is small again after better compression.
ROOMY = 3


def maintain_log_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    small_file: int = SMALL_FILE,
    cluster_columns: tuple[str, ...] = CLUSTER_COLUMNS,
) -> DataFrame:
    """Merge the files of every hour that holds two or more below ``small_file`` bytes.

    Other hours are neither read nor written.  The table stays complete at
    every moment, also when the job is stopped, and a second run finds nothing
    to merge.  Returns one row per hour with its rows, its files before and
    after, and whether it was merged.
    """
    before = cut_lineage(_profile(spark, path, schema, small_file))
    crowded = before.where("small > 1").select(*PARTITION_COLUMNS, F.greatest(F.lit(1), F.floor(F.col("bytes") / (ROOMY * small_file))).alias("n"))
    files = {(r["date"], r["hour"]): r["n"] for r in crowded.collect()}
    merge_hours(spark, path, schema, files, next_batch(spark, path, schema), cluster=cluster_columns)
    after = _profile(spark, path, schema, small_file).select(*PARTITION_COLUMNS, F.col("files").alias("files_after"))
    return before.join(after, list(PARTITION_COLUMNS)).select(
        *PARTITION_COLUMNS, "rows", F.col("files").alias("files_before"), "files_after", (F.col("small") > 1).alias("rewritten")
    )


def _profile(spark: SparkSession, path: str, schema: T.StructType, small_file: int) -> DataFrame:
    """Rows, files, bytes and small files of each hour."""
    return hour_files(spark, path, schema).groupBy(*PARTITION_COLUMNS).agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.count_if(F.col("size") < small_file).alias("small")
    )
