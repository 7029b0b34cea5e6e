"""Messages, models, SQL texts and layouts that must be refused or survive, on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from logbeacon.operators import model as M
from logbeacon.operators.enrich import distinct_request_logs
from logbeacon.operators.entries import normalize_entries
from logbeacon.operators.layout import compact_table, table_file_profile
from logbeacon.operators.scoring import ClusterModel, cluster_scores
from logbeacon.plans import scoring, sql
from logbeacon.sources.messages import parse_json_logs, quarantine_bad_messages
from logbeacon.sources.tables import request_logs

NOW = dt.datetime(2026, 3, 2, 10, 0)
TIME = '"timestamp": "2026-03-01T10:00:00"'

# Made-up message bodies: the first three are one object each, the rest are not.
OBJECTS = ["{%s}" % TIME, " {%s, \"status_code\": \"x\", \"ip\": \"1.1.1.1\"} " % TIME, '{"timestamp": 1e30}']
OTHERS = ["{%s} trailing" % TIME, '{%s}{"a": 1}' % TIME, "{%s}]" % TIME, "{%s}, {%s}" % (TIME, TIME), "[{%s}]" % TIME, "", " ", "null", "7", None]
# These close the list that a parser may put around a body, and go on.
OTHERS += ['{%s}],"x":[1' % TIME, '{%s}],"end":1}' % TIME, '{%s},{"end":1}]' % TIME, '{%s}],"end":1,"only":[{%s}' % (TIME, TIME)]


def messages(spark, bodies):
    rows = [(i, 0, None, body, NOW) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "msg_offset long, msg_partition int, msg_key string, msg_value string, broker_ts timestamp")


def test_only_whole_objects_are_parsed(spark):
    topic = messages(spark, OBJECTS + OTHERS)
    parsed = {r["msg_offset"]: r for r in parse_json_logs(topic).collect()}
    assert set(parsed) == {0, 1}
    assert parsed[1]["ip"] == "1.1.1.1" and parsed[1]["status_code"] is None
    reasons = {r["msg_offset"]: r["reason"] for r in quarantine_bad_messages(topic).collect()}
    assert reasons == {2: "bad_time"} | {i: "not_object" for i in range(3, 3 + len(OTHERS))}


def test_live_entries_survive_huge_numbers(spark):
    entries = {r["msg_offset"]: r["timestamp"] for r in normalize_entries(messages(spark, OBJECTS + OTHERS)).collect()}
    assert set(entries) == {0, 1, 2} and entries[2] == NOW


def test_time_with_a_newline_is_invalid(spark):
    topic = messages(spark, [json.dumps({"timestamp": "2026-03-01T10:00:00\n"}), json.dumps({"timestamp": "2026-03-01T10:00:00Z\n"})])
    assert parse_json_logs(topic).count() == 0


def test_constant_feature_still_gets_a_cluster(spark, small_dir):
    centres = ((0.1, 0.0, 0.1), (1.0, 0.0, 1.0), (5.0, 0.0, 5.0))
    model = ClusterModel(1, (0, 1, 2), centres, (100.0, 0.0, 5000.0), (80.0, 200.0, 900.0), (3, 2, 1))
    scores = cluster_scores(request_logs(spark, small_dir), model)
    assert scores.where("cluster IS NULL OR anomaly_type IS NULL").count() == 0


def test_damaged_model_file_loads_as_none(spark, scratch):
    folder = Path(scratch, "model")
    folder.mkdir()
    (folder / "part-0.parquet").write_bytes(b"not a table at all")
    assert M.load_model(spark, str(folder)) is None


def test_damaged_version_does_not_return_an_earlier_save(spark, sf_dir, scratch):
    assert scoring.run_model_roundtrip(spark, sf_dir, 2, f"{scratch}/m").count() == 3
    assert scoring.run_model_roundtrip(spark, sf_dir, 3, f"{scratch}/m").count() == 0


def test_training_that_does_not_settle_raises(spark, small_dir):
    with pytest.raises(M.TrainingError):
        M.train_cluster_model(request_logs(spark, small_dir), 1, max_refinements=1, tolerance=-1)


def test_sql_box_keeps_cells_and_refuses_files_and_java(spark, small_dir, scratch):
    sql.register_log_views(spark, request_logs(spark, small_dir))
    texts = [
        "SELECT CAST(NULL AS INT) AS a, 2 AS b",
        "SELECT 1 AS a, 2 AS a",
        "SELECT 1 AS `a``b`",
        "SELECT 'reflect(1)' AS word",
        "SELECT * FROM text.`/etc/hostname`",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
        "SELECT `java_method` /* x */ ('java.lang.System', 'lineSeparator')",
    ]
    asked = spark.createDataFrame([(i, "c", t) for i, t in enumerate(texts)], "request_id long, client_id string, query_text string")
    got = {r["request_id"]: (r["status"], r["row"]) for r in sql.sql_box(spark, asked, f"{scratch}/box").collect()}
    assert got[0] == ("ok", '{"a":null,"b":2}')
    assert got[1] == ("ok", '{"a":1,"a":2}')
    assert got[2] == ("ok", '{"a`b":1}')
    assert got[3][0] == "ok"
    assert {got[i] for i in (4, 5, 6)} == {("failed", None)}
    assert sql.sql_box(spark, asked.where("false"), f"{scratch}/none").count() == 0


def test_replays_are_removed_by_hashing(spark, small_dir):
    plan = distinct_request_logs(request_logs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("rows_per_file", [300, 10_000])
def test_compaction_never_adds_files(spark, small_dir, scratch, rows_per_file):
    logs = request_logs(spark, small_dir).where("timestamp IS NOT NULL").selectExpr("*", "date(timestamp) AS date", "hour(timestamp) AS hour")
    logs.repartition("date", "hour").write.partitionBy("date", "hour").parquet(f"{scratch}/source")
    compact_table(spark, f"{scratch}/source", f"{scratch}/target", rows_per_file=rows_per_file)
    before, after = (
        {(r["date"], r["hour"]): (r["files"], r["rows"]) for r in table_file_profile(spark.read.parquet(f"{scratch}/{t}")).collect()}
        for t in ("source", "target")
    )
    assert before.keys() == after.keys()
    for part, (files, rows) in after.items():
        assert rows == before[part][1]
        assert files <= max(before[part][0], 1 + -(-rows // rows_per_file) if rows > rows_per_file else 1)
