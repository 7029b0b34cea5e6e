"""The SQL box: only queries run, over the logs view, and results equal direct SQL."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

from logbeacon.plans import sql
from logbeacon.sources.tables import request_logs


def submissions(spark, texts):
    rows = [(i, f"client-{i % 2}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "request_id bigint, client_id string, query_text string")


def test_rejects_empty_and_refuses_non_queries(spark, small_dir, scratch):
    sql.register_log_views(spark, request_logs(spark, small_dir))
    # Made-up submissions: blanks, a destructive statement, misspelled SQL and valid queries.
    texts = [None, "", "  \n\t ", "DROP TABLE logs", "SELEC * FRM logs", "SELECT count(*) AS n FROM logs;",
             "SELECT 1 AS one -- trailing comment", "CREATE TABLE x AS SELECT 1", "SELECT * FROM missing_table"]
    out = sql.sql_box(spark, submissions(spark, texts), f"{scratch}/box").collect()
    status = {}
    for r in out:
        status.setdefault(r["request_id"], set()).add(r["status"])
    assert status[0] == status[1] == status[2] == {"rejected"}
    assert status[3] == status[4] == status[7] == status[8] == {"failed"}
    assert status[5] == status[6] == {"ok"}
    assert spark.table("logs").count() > 0
    n = [json.loads(r["row"])["n"] for r in out if r["request_id"] == 5]
    assert n == [spark.table("logs").count()]


def test_results_equal_direct_sql(spark, small_dir, scratch):
    sql.register_log_views(spark, request_logs(spark, small_dir))
    text = "SELECT endpoint, count(*) AS hits FROM logs WHERE status >= 400 GROUP BY endpoint"
    out = sql.sql_box(spark, submissions(spark, [text, text]), f"{scratch}/box").collect()
    direct = Counter((r["endpoint"], r["hits"]) for r in spark.sql(text).collect())
    for rid in (0, 1):
        rows = Counter((json.loads(r["row"]).get("endpoint"), json.loads(r["row"])["hits"]) for r in out if r["request_id"] == rid)
        assert rows == direct


def test_shipped_queries_run_as_sql(spark, sf_dir):
    names = sql.run_register_log_views(spark, sf_dir).collect()
    assert {r["name"] for r in names} == {"logs", "anomalies"}
    assert sql.run_minute_traffic(spark, sf_dir).count() == 10
    assert sql.run_user_session_analysis(spark, sf_dir).count() == 10


def test_a_runaway_text_is_stopped_alone(spark, scratch):
    # Made-up submissions: one counts far more pairs than any limit allows.
    texts = ["SELECT count(*) FROM range(1000000) a JOIN range(100000) b ON a.id * b.id % 7 = 3", "SELECT 1 AS one"]
    out = sql.sql_box(spark, submissions(spark, texts), f"{scratch}/box", seconds_per_text=10).collect()
    assert {r["request_id"]: r["status"] for r in out} == {0: "failed", 1: "ok"}


def test_texts_run_together_and_one_that_fails_alone(spark, small_dir, scratch):
    sql.register_log_views(spark, request_logs(spark, small_dir))
    # Made-up submissions: equal but for their limits; the last one fails while it runs.
    texts = [f"SELECT method, count(*) AS n FROM logs GROUP BY method ORDER BY n DESC, method LIMIT {k}" for k in (1, 2, 3)]
    sql.sql_box(spark, submissions(spark, texts), f"{scratch}/together")
    assert len(list(Path(scratch, "together", "rows").iterdir())) == 1
    failing = "SELECT raise_error(endpoint) AS n FROM logs"
    out = sql.sql_box(spark, submissions(spark, [*texts, failing]), f"{scratch}/box").collect()
    assert Counter((r["request_id"], r["status"]) for r in out) == {(0, "ok"): 1, (1, "ok"): 2, (2, "ok"): 3, (3, "failed"): 1}
    for i, text in enumerate(texts):
        assert sorted(r["row"] for r in out if r["request_id"] == i) == sorted(spark.sql(text).toJSON().collect())
