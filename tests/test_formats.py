"""Every job that stores a table follows the session's table format."""

from __future__ import annotations

from pathlib import Path

import pytest

from logbeacon.plans import jobs, streams

FORMAT = "spark.sql.sources.default"


@pytest.fixture()
def orc(spark):
    before = spark.conf.get(FORMAT)
    spark.conf.set(FORMAT, "orc")
    yield
    spark.conf.set(FORMAT, before)


def stored_kinds(folder: str) -> set[str]:
    return {p.suffix for p in Path(folder).rglob("part-*")}


@pytest.mark.parametrize("job", [jobs.run_backfill_enriched_table, jobs.run_widen_scored_table])
def test_batch_tables_in_orc(spark, small_dir, scratch, orc, job):
    table = job(spark, small_dir, output=f"{scratch}/orc")
    assert stored_kinds(f"{scratch}/orc") == {".orc"}
    rows = table.drop("processed_timestamp").cache()
    spark.conf.set(FORMAT, "parquet")
    same = job(spark, small_dir, output=f"{scratch}/parquet").drop("processed_timestamp")
    assert stored_kinds(f"{scratch}/parquet") == {".parquet"}
    assert rows.count() == same.count() > 0 and rows.exceptAll(same).isEmpty()


@pytest.mark.parametrize(
    "job, tables",
    [
        (streams.run_ingest_enriched_logs, ["table"]),
        (streams.run_detect_window_anomalies, ["logs", "alerts"]),
        (streams.run_endpoint_hour_rollup, ["hours"]),
        (streams.run_live_metrics_stream, ["updates"]),
    ],
)
def test_stream_tables_in_orc(spark, small_dir, scratch, orc, job, tables):
    assert job(spark, small_dir, root=scratch).count() > 0
    for name in tables:
        assert stored_kinds(f"{scratch}/{name}") == {".orc"}
