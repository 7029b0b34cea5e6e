"""The recorded layout of stored tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logbeacon.sources import writers
from logbeacon.sources.schema_history import recorded_schema

HOUR = "DATE'2026-03-01' AS date, 5 AS hour"


def lines(path: str) -> int:
    return sum(len(p.read_text().splitlines()) for p in Path(f"{path}.schemas").glob("part-*"))


def test_layout_grows_with_the_table_and_needs_no_footer(spark, scratch):
    path = f"{scratch}/t"
    writers.write_partitioned(spark.sql(f"SELECT 1L AS a, {HOUR}"), path)
    writers.write_partitioned(spark.sql(f"SELECT 2L AS a, 'x' AS b, {HOUR}"), path)
    writers.write_partitioned(spark.sql(f"SELECT 3L AS a, {HOUR}"), path)
    assert lines(path) == 2
    # A file that is no Parquet at all fails once its footer is opened, so planning a read opens none.
    Path(path, "date=2026-03-02", "hour=1").mkdir(parents=True)
    Path(path, "date=2026-03-02", "hour=1", "part-broken.parquet").write_text("not a table file")
    table = writers.read_table(spark, path)
    assert set(table.columns) == {"a", "b", "date", "hour"}
    got = table.where("date = DATE'2026-03-01'").select("a", "b", "hour").sort("a").collect()
    assert [tuple(r) for r in got] == [(1, None, 5), (2, "x", 5), (3, None, 5)]


def test_table_without_history_gets_one_from_its_files(spark, scratch):
    path = f"{scratch}/t"
    for columns in ("1 AS a", "2 AS a, 'x' AS b"):
        spark.sql(f"SELECT {columns}, {HOUR}").write.mode("append").partitionBy("date", "hour").parquet(path)
    assert recorded_schema(spark, path) is None
    writers.write_partitioned(spark.sql(f"SELECT 3 AS a, 0.5D AS c, {HOUR}"), path)
    got = writers.read_table(spark, path).select("a", "b", "c").sort("a").collect()
    assert [tuple(r) for r in got] == [(1, None, None), (2, "x", None), (3, None, 0.5)]


def test_a_column_keeps_its_type(spark, scratch):
    path = f"{scratch}/t"
    writers.write_partitioned(spark.sql(f"SELECT 1 AS a, {HOUR}"), path)
    with pytest.raises(ValueError, match="'A' is stored as int and cannot become string"):
        writers.write_partitioned(spark.sql(f"SELECT 'x' AS A, {HOUR}"), path)
    assert writers.read_table(spark, path).count() == 1


def test_a_replaced_table_starts_a_new_history(spark, scratch):
    path = f"{scratch}/t"
    writers.write_partitioned(spark.sql(f"SELECT 1 AS a, {HOUR}"), path)
    writers.write_partitioned(spark.sql(f"SELECT 'x' AS a, {HOUR}"), path, mode="overwrite")
    assert writers.read_table(spark, path).select("a").collect() == [("x",)]
    assert [f.dataType.simpleString() for f in writers.read_table(spark, path).select("a", F.col("hour")).schema] == ["string", "int"]
