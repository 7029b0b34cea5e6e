"""Boundary rows for categories, flags, rule scores and trailing ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logbeacon.functions.categories import endpoint_category, hour_traffic_peak, ip_class, method_category
from logbeacon.functions.timeparse import iso_timestamp
from logbeacon.operators import dashboard, reports
from logbeacon.operators.enrich import enrich_logs
from logbeacon.operators.scoring import rule_scores
from logbeacon.schema import REQUEST_LOG_SCHEMA

UTC = dt.timezone.utc


def log_rows(spark, rows):
    """Request-log rows from dicts; unspecified fields are NULL."""
    names = [f.name for f in REQUEST_LOG_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REQUEST_LOG_SCHEMA)


def test_latency_category_and_rule_score_ladder(spark):
    cases = [
        (200, 99, "fast", 0.1, "NORMAL", False, "low"),
        (399, 100, "medium", 0.1, "NORMAL", False, "low"),
        (200, 500, "slow", 0.1, "NORMAL", False, "low"),
        (200, 501, "slow", 0.3, "MEDIUM_RESPONSE", False, "low"),
        (200, 1000, "very_slow", 0.3, "MEDIUM_RESPONSE", False, "low"),
        (400, 499, "medium", 0.5, "ERROR", False, "low"),
        (499, 1001, "very_slow", 0.6, "SLOW_RESPONSE", True, "medium"),
        (200, 2000, "very_slow", 0.6, "SLOW_RESPONSE", True, "medium"),
        (200, 2001, "very_slow", 0.8, "VERY_SLOW_RESPONSE", True, "medium"),
        (500, 2001, "very_slow", 0.9, "CRITICAL_ERROR", True, "high"),
        (None, None, "very_slow", 0.1, "NORMAL", False, "low"),
    ]
    t = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    rows = [{"log_id": i, "timestamp": t, "status_code": s, "response_time": r} for i, (s, r, *_) in enumerate(cases)]
    got = rule_scores(enrich_logs(log_rows(spark, rows))).orderBy("log_id").collect()
    for row, (s, r, cat, score, typ, flag, conf) in zip(got, cases):
        assert row["response_time_category"] == cat
        assert (row["anomaly_score"], row["anomaly_type"], row["is_anomaly"], row["ml_confidence"]) == (score, typ, flag, conf)
        assert row["detection_method"] == "RULE_BASED"


def test_flags_follow_nulls_and_thresholds(spark):
    t = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    rows = [
        {"log_id": 1, "timestamp": t, "status_code": 1000 - 600, "response_time": 1000},
        {"log_id": 2, "timestamp": t, "status_code": 500, "response_time": 1001},
        {"log_id": 3, "timestamp": t},
    ]
    got = {r["log_id"]: r for r in enrich_logs(log_rows(spark, rows)).collect()}
    assert (got[1]["is_error"], got[1]["is_critical_error"], got[1]["is_slow"]) == (True, False, False)
    assert (got[2]["is_error"], got[2]["is_critical_error"], got[2]["is_slow"]) == (True, True, True)
    assert (got[3]["is_error"], got[3]["is_critical_error"], got[3]["is_slow"]) == (None, None, None)


def test_category_labels(spark):
    ips = ["192.168.1.1", "10.0.0.1", "192.1689", "172.16.0.1", "100.0.0.1", None]
    endpoints = ["/api/admin", "/administrator", "/author", "/api", None, "/API/x"]
    methods = ["HEAD", "PATCH", "DELETE", "get", "OPTIONS", None]
    hours = [8, 23, 9, 17, 18, 22]
    df = spark.createDataFrame(list(zip(ips, endpoints, methods, hours)), "ip string, endpoint string, method string, hour int")
    got = df.select(
        ip_class("ip").alias("i"), endpoint_category("endpoint").alias("e"),
        method_category("method").alias("m"), hour_traffic_peak("hour").alias("h"),
    ).collect()
    assert [r["i"] for r in got] == ["internal", "internal", "internal", "external", "external", "external"]
    assert [r["e"] for r in got] == ["api", "admin", "auth", "web", "web", "web"]
    assert [r["m"] for r in got] == ["read", "write", "delete", "other", "other", "other"]
    assert [r["h"] for r in got] == ["off_hours", "off_hours", "business_hours", "business_hours", "evening", "evening"]


def test_calendar_parts_are_utc_and_sunday_is_one(spark):
    t = dt.datetime(2026, 3, 1, 23, 59, 59, 999999, tzinfo=UTC)  # a Sunday
    got = enrich_logs(log_rows(spark, [{"log_id": 1, "timestamp": t}])).first()
    assert (got["date"], got["hour"], got["minute"], got["day_of_week"]) == (dt.date(2026, 3, 1), 23, 59, 1)
    assert got["hour_traffic_peak"] == "off_hours"


def test_iso_time_parsing(spark):
    texts = {
        "2026-03-01T10:43:59.607590": dt.datetime(2026, 3, 1, 10, 43, 59, 607590),
        "2026-03-05T18:51:59.378505-05:00": dt.datetime(2026, 3, 5, 23, 51, 59, 378505),
        "2026-03-01T10:43:59Z": dt.datetime(2026, 3, 1, 10, 43, 59),
        "2026-03-01T10:43:59+05:30": dt.datetime(2026, 3, 1, 5, 13, 59),
        "2026-03-01T10:43:59.1": dt.datetime(2026, 3, 1, 10, 43, 59, 100000),
        "2026-02-30T10:00:00": None,
        "2026-03-01 10:43:59": None,
        "2026-03-01T10:43:59.1234567": None,
        "1741000000000": None,
        "2026-03-01": None,
        " 2026-03-01T10:43:59": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in texts], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", iso_timestamp("t").alias("p")).collect()}
    assert got == texts


def test_trailing_range_bounds(spark):
    as_of = dt.datetime(2026, 3, 14, 12, 0, tzinfo=UTC)
    five = dt.timedelta(minutes=5)
    rows = [
        {"log_id": 1, "timestamp": as_of - five, "status_code": 500, "response_time": 10, "ip": "a"},
        {"log_id": 2, "timestamp": as_of - five + dt.timedelta(microseconds=1), "status_code": 500, "response_time": 20, "ip": "a"},
        {"log_id": 3, "timestamp": as_of, "status_code": 200, "response_time": 30, "ip": None},
        {"log_id": 4, "timestamp": as_of + dt.timedelta(microseconds=1), "status_code": 500, "response_time": 40, "ip": "b"},
        {"log_id": 5, "timestamp": None, "status_code": 500, "response_time": 40, "ip": "b"},
    ]
    logs = log_rows(spark, rows)
    vol = dashboard.log_volume_rate(logs, as_of).first()
    assert (vol["requests"], vol["rate"], vol["band"]) == (2, 2 / 300, "green")
    p95 = dashboard.latency_p95(logs, as_of).first()
    assert p95["n"] == 2 and abs(p95["p95"] - (20 + 0.95 * 10)) < 1e-9
    ips = dashboard.top_anomalous_ips(logs, as_of).collect()
    assert [(r["ip"], r["anomalies"]) for r in ips] == [("a", 1)]
    ratio = {r["endpoint"]: r["error_ratio"] for r in dashboard.endpoint_error_ratio(logs, as_of).collect()}
    assert ratio == {None: 0.5}


def test_recent_window_and_half_up_mean(spark):
    as_of = dt.datetime(2026, 3, 14, 12, 0, tzinfo=UTC)
    day_before = dt.datetime(2026, 3, 13, tzinfo=UTC)
    rows = [
        {"log_id": 1, "timestamp": day_before, "response_time": 1, "endpoint": "/a"},
        {"log_id": 2, "timestamp": day_before + dt.timedelta(minutes=1), "response_time": 2, "endpoint": "/a"},
        {"log_id": 3, "timestamp": day_before - dt.timedelta(microseconds=1), "response_time": 100, "endpoint": "/b"},
        {"log_id": 4, "timestamp": day_before + dt.timedelta(minutes=2), "response_time": None, "endpoint": None},
    ]
    logs = log_rows(spark, rows)
    hours = reports.errors_by_hour(logs, as_of).collect()
    assert [(r["date"], r["hour"], r["total_requests"], r["avg_response_time"]) for r in hours] == [
        (dt.date(2026, 3, 13), 0, 3, 1.5)
    ]
    top = reports.top_endpoints(logs, as_of).collect()
    assert [(r["endpoint"], r["request_count"]) for r in top] == [("/a", 2), (None, 1)]
    # The exact mean 201 / 200 = 1.005 sits on a tie: half up gives 1.01,
    # where rounding the double 1.005 (stored just below) would give 1.0.
    tie = log_rows(spark, [
        {"log_id": i, "timestamp": day_before, "response_time": v} for i, v in enumerate([1] * 199 + [2])
    ])
    assert reports.errors_by_hour(tie, as_of).first()["avg_response_time"] == 1.01


def test_top_k_ties_break_on_key_nulls_last(spark):
    as_of = dt.datetime(2026, 3, 14, 12, 0, tzinfo=UTC)
    t = as_of - dt.timedelta(hours=1)
    endpoints = [None, "/z", "/b", "/a"] + [f"/e{i:02d}" for i in range(10)]
    logs = log_rows(spark, [{"log_id": i, "timestamp": t, "endpoint": e} for i, e in enumerate(endpoints)])
    got = [r["endpoint"] for r in reports.top_endpoints(logs, as_of).collect()]
    assert got == sorted(e for e in endpoints if e is not None)[:10]


def test_window_alert_priority_and_quiet_window(spark):
    from logbeacon.operators.windows import window_anomalies, windowed_metrics

    t = dt.datetime(2026, 3, 1, 12, 0, 30, tzinfo=UTC)
    rows = [{"log_id": 1, "timestamp": t, "endpoint": "/q", "status_code": 503, "response_time": 5000, "ip": "1.1.1.1"}]
    rows += [{"log_id": 10 + i, "timestamp": t, "endpoint": "/busy", "status_code": 200, "ip": f"9.9.{i % 7}.1"} for i in range(1001)]
    rows += [{"log_id": 5000, "timestamp": t, "endpoint": "/slow", "status_code": 200, "response_time": 2001, "ip": None}]
    rows += [{"log_id": 5001, "timestamp": t, "endpoint": "/ok", "status_code": 200, "response_time": 2000, "ip": "2.2.2.2"}]
    alerts = {r["endpoint"]: r for r in window_anomalies(windowed_metrics(log_rows(spark, rows))).collect()}
    assert set(alerts) == {"/q", "/busy", "/slow"}
    assert alerts["/q"]["anomaly_type"] == "HIGH_ERROR_RATE" and alerts["/q"]["is_slow_response"]
    assert alerts["/busy"]["anomaly_type"] == "TRAFFIC_SPIKE" and alerts["/busy"]["unique_ips"] == 7
    assert alerts["/busy"]["is_slow_response"] is None
    assert alerts["/slow"]["anomaly_type"] == "SLOW_RESPONSE" and alerts["/slow"]["unique_ips"] == 0
    assert alerts["/q"]["window_start"] == dt.datetime(2026, 3, 1, 12, 0)


def test_sliding_windows_match_direct_windows(spark, sf_dir):
    from logbeacon.operators.windows import sliding_endpoint_metrics
    from logbeacon.sources.tables import request_logs

    logs = request_logs(spark, sf_dir)
    fast = sliding_endpoint_metrics(logs)
    direct = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "5 minutes", "1 minute").start.alias("window_start"), "endpoint")
        .agg(F.count(F.lit(1)).alias("request_count"), F.avg("response_time").alias("avg_response_time"))
    )
    a = {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 6)) for r in fast.select("window_start", "endpoint", "request_count", "avg_response_time").collect()}
    b = {(r[0], r[1]): (r[2], None if r[3] is None else round(r[3], 6)) for r in direct.collect()}
    assert a == b


def test_late_arrival_profile_counts_and_ranks(spark, sf_dir):
    import duckdb

    from logbeacon.operators.traffic import late_arrival_profile
    from logbeacon.sources.tables import request_logs

    got = {r["date"]: r for r in late_arrival_profile(request_logs(spark, sf_dir)).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT CAST(timezone('UTC', timestamp) AS DATE) AS d, "
        f"(epoch_us(ingested_at) - epoch_us(timestamp)) / 1e6 AS delay "
        f"FROM read_parquet('{sf_dir}/request_logs.parquet') WHERE timestamp IS NOT NULL"
    ).fetchall()
    by_day = {}
    for d, delay in rows:
        by_day.setdefault(d, []).append(delay)
    assert set(got) == set(by_day)
    for d, delays in by_day.items():
        r = got[d]
        delays.sort()
        n = len(delays)
        assert r["rows"] == n and r["late_rows"] == sum(x > 120 for x in delays)
        assert abs(r["max_delay_s"] - delays[-1]) < 1e-6
        for p, col in ((0.5, "p50_delay_s"), (0.95, "p95_delay_s")):
            rank = sum(x <= r[col] + 1e-9 for x in delays)
            assert abs(rank - p * n) <= max(1, 0.001 * n) + 1


def test_sessions_break_at_the_gap(spark):
    from logbeacon.operators.traffic import session_summary

    t = dt.datetime(2026, 3, 1, 12, 0, tzinfo=UTC)
    gaps = [0, 29 * 60 + 59, 30 * 60, 10, 45 * 60]  # seconds after the previous request
    times, now = [], t
    for g in gaps:
        now = now + dt.timedelta(seconds=g)
        times.append(now)
    rows = [{"log_id": i, "timestamp": ts, "session_id": "s1", "status_code": 500 if i == 3 else 200} for i, ts in enumerate(times)]
    rows.append({"log_id": 99, "timestamp": t, "session_id": None})
    got = sorted(session_summary(log_rows(spark, rows)).collect(), key=lambda r: r["first_request"])
    assert [(r["requests"], r["errors"]) for r in got] == [(2, 0), (2, 1), (1, 0)]
    assert got[0]["duration_s"] == 29 * 60 + 59


def test_endpoint_templates_fold_ids(spark):
    from logbeacon.operators.traffic import endpoint_template, endpoint_template_report

    paths = ["/api/v2/catalog/items/172807", "/api/v2/catalog/items/5/reviews", "/api/v2", "/orders/00ab12cd34ef",
             "/API/v2/items/7", "/x/12a", None, ""]
    df = spark.createDataFrame([(p,) for p in paths], "endpoint string")
    got = [r[0] for r in df.select(endpoint_template(F.col("endpoint"))).collect()]
    assert got == ["/api/v2/catalog/items/{id}", "/api/v2/catalog/items/{id}/reviews", "/api/v2", "/orders/{id}",
                   "/API/v2/items/{id}", "/x/12a", None, ""]
    t = dt.datetime(2026, 3, 1, tzinfo=UTC)
    logs = log_rows(spark, [{"log_id": i, "timestamp": t, "endpoint": f"/items/{i}", "status_code": 404 if i % 2 else 200,
                             "response_time": i} for i in range(1, 101)])
    r = endpoint_template_report(logs).first()
    assert (r["template"], r["requests"], r["errors"]) == ("/items/{id}", 100, 50)
    assert abs(r["distinct_paths"] - 100) <= 6  # HyperLogLog++ at 2% relative standard deviation
    assert 94 <= r["p95_response_time"] <= 96


def test_named_time_ranges(spark):
    as_of = dt.datetime(2026, 3, 14, 12, 0, tzinfo=UTC)
    times = [
        dt.datetime(2026, 3, 12, 23, 59, 59, tzinfo=UTC),
        dt.datetime(2026, 3, 13, 0, 0, tzinfo=UTC),
        dt.datetime(2026, 3, 14, 0, 0, tzinfo=UTC),
        dt.datetime(2026, 3, 14, 11, 0, tzinfo=UTC),
        as_of,
        dt.datetime(2026, 3, 14, 12, 0, 1, tzinfo=UTC),
    ]
    logs = log_rows(spark, [{"log_id": i, "timestamp": t} for i, t in enumerate(times)])

    def ids(df):
        return sorted(r["log_id"] for r in df.collect())

    assert ids(reports.time_range_filter(logs, as_of, "yesterday")) == [1, 2, 3, 4]
    assert ids(reports.time_range_filter(logs, as_of, "today")) == [2, 3, 4]
    assert ids(reports.time_range_filter(logs, as_of, "trailing", dt.timedelta(hours=1))) == [4]


def test_stored_table_registers_with_partitions(spark, small_dir, scratch):
    from logbeacon.plans import sql
    from logbeacon.plans.jobs import write_enriched_table
    from logbeacon.sources.tables import request_logs

    path = f"{scratch}/stored"
    logs = request_logs(spark, small_dir)
    write_enriched_table(logs, path)
    table = sql.register_table(spark, "stored_logs_test", path)
    assert "date" in table.columns and "hour" in table.columns
    assert spark.sql("SELECT count(*) AS n FROM stored_logs_test").first()["n"] == logs.where("timestamp IS NOT NULL").count()
    spark.sql("DROP TABLE stored_logs_test")
