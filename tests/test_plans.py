"""Physical plans: no Python in row paths, pruned scans, pushed filters, partition pruning."""

from __future__ import annotations

import contextlib
import io

import pytest

from logbeacon.operators import reports
from logbeacon.plans import jobs, live, messages, reports as report_jobs, scoring, sql


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


JOBS = [
    report_jobs.run_enrich_logs, report_jobs.run_window_anomalies, report_jobs.run_sliding_endpoint_metrics,
    report_jobs.run_top_endpoints, report_jobs.run_errors_by_hour, report_jobs.run_user_stats,
    report_jobs.run_latency_p95_approx, report_jobs.run_session_summary, report_jobs.run_endpoint_templates,
    messages.run_parse_json_logs, live.run_normalize_entries, live.run_live_metrics, live.run_metric_status,
    scoring.run_cluster_scores, scoring.run_rule_model_crosstab, sql.run_minute_traffic,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_report_scan_reads_two_columns_with_pushed_time_bounds(spark, small_dir):
    text = plan_text(report_jobs.run_top_endpoints(spark, small_dir))
    assert "ReadSchema: struct<timestamp:timestamp,endpoint:string>" in text
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(timestamp" in pushed[0] and "LessThanOrEqual(timestamp" in pushed[0]


def test_report_prunes_date_partitions(spark, small_dir, scratch):
    path = f"{scratch}/enriched"
    jobs.write_enriched_table(report_jobs.request_logs(spark, small_dir), path)
    table = spark.read.parquet(path)
    text = plan_text(reports.top_endpoints(table, "2026-03-14T23:59:59.999999Z"))
    partition_filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert partition_filters and "2026-03-13" in partition_filters[0] and "2026-03-14" in partition_filters[0]
