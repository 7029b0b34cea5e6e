"""Layout jobs of a stored log table: Z-order compaction and a file profile."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.schema import PARTITION_COLUMNS

CLUSTER_COLUMNS = ("endpoint", "status_code")
ROWS_PER_FILE = 2_000_000
# Z-order resolution: 2**8 range buckets per column, cut points from at most
# this many sampled values.
ZORDER_BITS = 8
SAMPLE_ROWS = 100_000
SEED = 42


def table_file_profile(table: DataFrame) -> DataFrame:
    """Files, bytes and rows per date and hour partition of a stored table.

    Uses the file metadata column, so only the partition columns are read:
    rows are counted per file first, then files per partition.
    """
    per_file = table.select(
        *PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")
    ).groupBy(*PARTITION_COLUMNS, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
    return per_file.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.sum("rows").alias("rows")
    )


def sampled_boundaries(
    table: DataFrame, columns: tuple[str, ...], buckets: int, total: int, sample_rows: int = SAMPLE_ROWS
) -> dict[str, list]:
    """About ``buckets - 1`` ascending cut points per column, from one bounded random sample."""
    fraction = min(1.0, sample_rows / max(total, 1))
    sample = table.select(*columns).sample(fraction=fraction, seed=SEED).collect()
    cuts = {}
    for i, column in enumerate(columns):
        values = sorted(r[i] for r in sample if r[i] is not None)
        picked = [values[min(len(values) - 1, (k * len(values)) // buckets)] for k in range(1, buckets)] if values else []
        cuts[column] = sorted(set(picked))
    return cuts


def range_bucket(column: Column, cuts: list) -> Column:
    """Order-preserving bucket of a value: NULL is 0, else 1 + number of cut points at or below it."""
    if not cuts:
        return F.when(column.isNull(), F.lit(0)).otherwise(F.lit(1))
    bounds = F.array(*[F.lit(c) for c in cuts])
    return F.when(column.isNull(), F.lit(0)).otherwise(F.size(F.filter(bounds, lambda b: b <= column)) + 1)


def z_value(buckets: list[Column], bits: int) -> Column:
    """Interleave the low ``bits`` bits of each bucket id (Morton order)."""
    z = F.lit(0).cast("long")
    n = len(buckets)
    for bit in range(bits):
        for i, b in enumerate(buckets):
            one = F.shiftright(b.cast("long"), bit).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(one, bit * n + i))
    return z


def compact_table(
    spark: SparkSession,
    source: str,
    target: str,
    rows_per_file: int = ROWS_PER_FILE,
    cluster_columns: tuple[str, ...] = CLUSTER_COLUMNS,
    bits: int = ZORDER_BITS,
) -> DataFrame:
    """Rewrite a partitioned table into fewer, larger files Z-ordered on the cluster columns.

    Each cluster column is mapped to an order-preserving bucket (cut points
    from a bounded sample, so the driver never sees more than
    ``SAMPLE_ROWS`` values per column), the bucket bits are interleaved into
    one Z-value, and rows are range-partitioned on (date, hour, z) into
    about ``rows / rows_per_file`` tasks and sorted within each.  Every file
    then covers a compact box of endpoint and status values, which keeps
    Parquet min/max statistics selective for filters on either column.  The
    source is only read; the result goes to ``target``.
    """
    table = spark.read.load(source)
    total = table.count()
    tasks = max(1, math.ceil(total / rows_per_file))
    cuts = sampled_boundaries(table, cluster_columns, 2**bits - 1, total)
    buckets = [range_bucket(F.col(c), cuts[c]) for c in cluster_columns]
    # A deterministic row hash ends the range key, so the partitioner can cut
    # inside one hot (date, hour, z) cell instead of giving it to one task;
    # being deterministic, a retried task sees the same cut points.
    row_hash = F.xxhash64(*[F.col(c) for c in table.columns if c not in PARTITION_COLUMNS])
    keyed = table.withColumns({"_z": z_value(buckets, bits), "_h": row_hash})
    # Only partitions of more than one file may be cut; there are at most
    # ``tasks`` of them.  The others go to one task each, and so to one file.
    sizes = table.groupBy(*PARTITION_COLUMNS).count().where(F.col("count") > rows_per_file).drop("count").collect()
    large = spark.createDataFrame(sizes, table.select(*PARTITION_COLUMNS).schema).withColumn("_cut", F.lit(True))
    keyed = keyed.join(large, list(PARTITION_COLUMNS), "left")
    cuts_at = [F.when(F.col("_cut"), F.col(c)) for c in ("_z", "_h")]
    clustered = keyed.repartitionByRange(tasks, *PARTITION_COLUMNS, *cuts_at).sortWithinPartitions(
        *PARTITION_COLUMNS, "_z", *cluster_columns
    )
    clustered.drop("_z", "_h", "_cut").write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).save(target)
    return spark.read.load(target)
