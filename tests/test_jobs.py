"""Table jobs: round trips, idempotent backfill, widening, compaction and profiles."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from logbeacon.operators.enrich import enrich_logs, timed_logs
from logbeacon.operators.layout import compact_table, table_file_profile
from logbeacon.plans import jobs
from logbeacon.schema import PARTITION_COLUMNS
from logbeacon.sources import writers
from logbeacon.sources.messages import parse_json_logs
from logbeacon.sources.tables import request_logs


def bag(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_json_lines_round_trip(spark, odd_dir, scratch):
    logs = request_logs(spark, odd_dir)
    back = jobs.run_export_json_lines(spark, odd_dir, output=f"{scratch}/json")
    assert bag(back) == bag(logs)


def test_published_messages_parse_back_to_the_rows(spark, odd_dir, scratch):
    logs = request_logs(spark, odd_dir)
    msgs = jobs.run_publish_keyed_json(spark, odd_dir, output=f"{scratch}/topic")
    assert msgs.count() == logs.count()
    assert msgs.where("key = ''").count() == 0
    parsed = parse_json_logs(msgs.select(F.lit(0).alias("msg_offset"), F.col("value").alias("msg_value")))
    raw = [c for c in parsed.columns if c != "msg_offset"]
    assert bag(parsed, raw) == bag(timed_logs(logs), raw)


def test_backfill_is_idempotent(spark, odd_dir, scratch):
    path = f"{scratch}/enriched"
    logs = request_logs(spark, odd_dir)
    jobs.backfill_enriched_table(logs, path)
    first = bag(spark.read.parquet(path).drop("processed_timestamp"))
    jobs.backfill_enriched_table(logs, path)
    second = spark.read.parquet(path)
    assert bag(second.drop("processed_timestamp")) == first
    expected = logs.where("timestamp IS NOT NULL").select("log_id").distinct().count()
    assert second.count() == expected == second.select("log_id").distinct().count()


def test_widened_table_reads_old_rows_as_null(spark, small_dir, scratch):
    out = jobs.run_widen_scored_table(spark, small_dir, output=f"{scratch}/scored")
    timed = request_logs(spark, small_dir).where("timestamp IS NOT NULL").count()
    assert out.count() == timed
    old = out.where("timestamp < timestamp'2026-03-08 00:00:00'")
    assert old.where("anomaly_score IS NOT NULL OR detection_method IS NOT NULL").count() == 0
    new = out.where("timestamp >= timestamp'2026-03-08 00:00:00'")
    assert new.where("anomaly_score IS NULL OR detection_method <> 'RULE_BASED'").count() == 0


def _file_endpoint_pairs(spark, path):
    files = spark.read.parquet(path).select(F.col("_metadata.file_path").alias("f"), "endpoint").distinct()
    return files.count()


def test_compaction_keeps_rows_and_clusters_files(spark, sf_dir, scratch):
    source, target, split = f"{scratch}/src", f"{scratch}/dst", f"{scratch}/split"
    rows = enrich_logs(timed_logs(request_logs(spark, sf_dir)))
    rows.repartition(6).write.partitionBy(*PARTITION_COLUMNS).parquet(source)
    before = bag(spark.read.parquet(source))
    out = compact_table(spark, source, target, rows_per_file=5000)
    assert bag(out) == before
    assert bag(spark.read.parquet(source)) == before
    files_before = {(r[0], r[1]): r[2] for r in table_file_profile(spark.read.parquet(source)).select("date", "hour", "files").collect()}
    files_after = {(r[0], r[1]): r[2] for r in table_file_profile(spark.read.parquet(target)).select("date", "hour", "files").collect()}
    assert files_after.keys() == files_before.keys()
    assert all(files_after[k] <= files_before[k] for k in files_after)
    assert _file_endpoint_pairs(spark, target) < _file_endpoint_pairs(spark, source)

    # Split finely, files are compact in both columns: fewer distinct values
    # per file than a random split of the same rows into as many files.
    compact_table(spark, source, split, rows_per_file=40)
    files = spark.read.parquet(split).select("*", F.col("_metadata.file_path").alias("f"))
    per_partition = files.groupBy(*PARTITION_COLUMNS).agg(F.count_distinct("f").alias("k"))
    assert per_partition.where("k > 1").count() > 0
    shuffled = files.join(per_partition, PARTITION_COLUMNS).withColumn("rf", F.floor(F.rand(7) * F.col("k")))
    for column in ("endpoint", "status_code"):
        clustered = files.groupBy(*PARTITION_COLUMNS, "f").agg(F.count_distinct(column).alias("n")).agg(F.sum("n")).first()[0]
        random = shuffled.groupBy(*PARTITION_COLUMNS, "rf").agg(F.count_distinct(column).alias("n")).agg(F.sum("n")).first()[0]
        assert clustered < random, column


def test_z_value_interleaves_bits(spark):
    from logbeacon.operators.layout import z_value

    df = spark.createDataFrame([(0, 0), (1, 0), (0, 1), (1, 1), (2, 0), (3, 3)], "a int, b int")
    got = [r[0] for r in df.select(z_value([F.col("a"), F.col("b")], 2)).collect()]
    assert got == [0, 1, 2, 3, 4, 15]


def test_file_profile_counts_rows_per_partition(spark, small_dir):
    prof = jobs.run_table_file_profile(spark, small_dir)
    want = (
        request_logs(spark, small_dir).where("timestamp IS NOT NULL")
        .groupBy(F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).count()
    )
    assert {(r[0], r[1]): r[2] for r in prof.select("date", "hour", "rows").collect()} == {
        (r[0], r[1]): r[2] for r in want.collect()
    }
    assert prof.where("files < 1 OR bytes <= 0").count() == 0


def test_merged_schema_read_of_required_columns(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    spark.range(1).select(F.lit(2).alias("a"), F.lit("x").alias("b")).write.mode("append").parquet(path)
    got = sorted(writers.read_table(spark, path, merge_schema=True).collect())
    assert [tuple(r) for r in got] == [(1, None), (2, "x")]


def test_json_array_form_reads_the_same_rows(spark, small_dir, scratch):
    import json as _json

    logs = request_logs(spark, small_dir)
    rows = [_json.loads(r) for r in logs.select(F.to_json(F.struct("*"), writers.JSON_WRITE_OPTIONS)).toPandas().iloc[:, 0]]
    path = f"{scratch}/array.json"
    with open(path, "w", encoding="utf-8") as fh:
        _json.dump(rows, fh, ensure_ascii=False)
    back = writers.read_json_lines(spark, path, array_form=True)
    assert bag(back) == bag(logs)
