"""Near-duplicate vectors: sign hashing by random hyperplanes, exact cosine, connected components.

Equal vectors are merged first.  Each distinct vector is then put into one
bucket per hash table, named by the sides of random hyperplanes on which it
lies.  Vectors that share a bucket are compared by their exact cosine in double
precision; a pair that shares several buckets counts in the first one only.
Larger buckets are cut into cells, and every pair of cells is compared in a
group of its own, so no task holds more than two cells.

The number of hyperplanes follows the number of vectors, which keeps buckets
the same size at any scale.  The number of tables follows from it: a pair
whose cosine is just the threshold is missed with probability ``MISS``, a closer
one more rarely.

Defined results: a vector that is null, empty or zero, or holds a null, NaN or
infinite component, links with nothing; vectors of different length never
link; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.llm.components import local_roots, smallest_members
from logbeacon.llm.frames import stored, table

MIN_COSINE = 0.95
MISS = 1e-6
BUCKET_ROWS = 256
CELL_ROWS = 1024
SEED = 7

_PAIR_ROWS = 512


def table_plan(n_vectors: int, min_cosine: float = MIN_COSINE, miss: float = MISS) -> tuple[int, int]:
    """Hyperplanes per table, and tables, for so many distinct vectors."""
    planes = min(62, max(2, math.ceil(math.log2(max(1, n_vectors) / BUCKET_ROWS))))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(miss) / math.log1p(-together))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Equal-length vectors as unit rows in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _signatures(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """Add ``codes``, one bucket code per table."""

    def run(batches):
        for batch in batches:
            column = batch.column("vector")
            sizes = column.value_lengths().to_numpy()
            codes = np.zeros((len(sizes), tables), dtype=np.int64)
            for size in np.unique(sizes):
                which = np.flatnonzero(sizes == size)
                normals = np.random.default_rng(SEED).standard_normal((size, tables * planes))
                sides = _matrix(column.take(pa.array(which)), size) @ normals > 0
                codes[which] = sides.reshape(-1, tables, planes) @ (np.int64(1) << np.arange(planes, dtype=np.int64))
            listed = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * tables, codes.reshape(-1))
            yield pa.RecordBatch.from_arrays([*batch.columns, listed], names=[*batch.schema.names, "codes"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema.fields)
    return vectors.mapInArrow(run, f"{fields}, codes array<bigint>")


def _compare(min_cosine: float):
    """Links inside one cell or between two, as link counts and a spanning set of links."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        low, high, at = (rows[c][0].as_py() for c in ("low", "high", "at"))
        n, size = len(rows), rows["size"][0].as_py()
        unit = _matrix(rows["vector"].chunk(0), size)
        cell, copies, node = (rows[c].to_numpy() for c in ("cell", "copies", "node"))
        codes = rows["codes"].chunk(0).flatten().to_numpy().reshape(n, -1)[:, :at]
        ends = []
        for lo in range(0, n, _PAIR_ROWS):
            a, b = np.nonzero(unit[lo : lo + _PAIR_ROWS] @ unit.T >= min_cosine)
            a += lo
            fresh = (a < b) & ((low == high) | (cell[a] != cell[b]))
            a, b = a[fresh], b[fresh]
            for earlier in range(at):
                fresh = codes[a, earlier] != codes[b, earlier]
                a, b = a[fresh], b[fresh]
            ends.append((a, b))
        a, b = (np.concatenate(x) for x in zip(*ends, strict=True))
        links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        some = np.flatnonzero(links)
        return pa.table(
            {"node": node[some], "links": links[some].astype(np.int64), "other": node[local_roots(n, a, b)[some]]}
        )

    return run


def linked_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE, miss: float = MISS
) -> DataFrame:
    """``(id, n_links, component_id)`` for every row: rows linked directly, and the smallest id that can be reached."""
    usable = (
        (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = vectors.select(F.col(key).alias("id"), F.when(usable, F.col(vector)).alias("vector"))
    distinct = (
        rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
        .select(F.monotonically_increasing_id().alias("node"), "first", "copies", "vector")
    )
    distinct = stored(distinct, "vectors")
    planes, tables = table_plan(distinct.count(), min_cosine, miss)

    placed = _signatures(distinct.select("node", "copies", "vector"), planes, tables)
    placed = placed.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("at", "code"))
    bucket = ["size", "at", "code"]
    large = stored(placed.groupBy(*bucket).count().where(F.col("count") > CELL_ROWS), "buckets")
    cells = F.coalesce(F.ceil(F.col("count") / CELL_ROWS), F.lit(1)).cast("int")
    cut = (
        placed.join(large, bucket, "left").withColumn("cells", cells)
        .withColumn("cell", F.pmod(F.xxhash64("node"), "cells").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("node", "copies", "vector", "codes", *bucket, "cell", F.least("cell", "with").alias("low"), F.greatest("cell", "with").alias("high"))
    )
    found = stored(
        cut.groupBy(*bucket, "low", "high").applyInArrow(_compare(min_cosine), "node long, links long, other long"), "near"
    )
    tops = smallest_members(distinct.select("node", "first"), found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.join(counts, "node", "left").join(tops, "node").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "top"
    )
    return rows.join(known, "vector", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("top", "id").alias("component_id")
    )


def run_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding; the first of each group is kept."""
    found = linked_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
