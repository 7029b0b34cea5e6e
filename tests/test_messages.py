"""Topic-message parsing, quarantine and lenient live-view entries."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from logbeacon.operators import entries as E
from logbeacon.operators import live as L
from logbeacon.schema import MESSAGE_SCHEMA
from logbeacon.sources.messages import parse_json_logs, quarantine_bad_messages
from logbeacon.sources.tables import log_messages

BROKER = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)

# Made-up message bodies covering each producer shape and each kind of damage.
BODIES = {
    0: '{"timestamp": "2026-03-01T10:00:00.5", "ip": "10.0.0.1", "method": "get", "endpoint": "/api/x ", "status_code": 200, "response_time": 0, "request_size": 12}',
    1: '{"timestamp": "2026-03-01T10:00:00+01:00", "status_code": "503", "response_time": 1.5, "bytes_sent": 3000000000, "user_id": "caf\\u00e9"}',
    2: "{'timestamp': '2026-03-01T10:00:00Z', 'status_code': 404, 'endpoint': '/single'}",
    3: '{"timestamp": 1772359200123.456, "status": 502, "responseTime": 77, "userId": "acct-1", "sessionId": ""}',
    4: '{"timestamp": 1772359200000, "status_code": 201, "status": 500, "session_id": "s-1"}',
    5: '{"timestamp": "2026-02-30T10:00:00", "status_code": 200}',
    6: '{"status_code": 200}',
    7: '[{"timestamp": "2026-03-01T10:00:00"}]',
    8: "null",
    9: "",
    10: "   ",
    11: '{"timestamp": "2026-03-01T10:00:00"',
    12: "plain words",
    13: None,
    14: '{"timestamp": null, "ip": null}',
    15: '{"timestamp": "2026-03-01T10:00:00", "ip": null, "user_id": "", "userId": "acct-9", "status_code": 3000000000, "status": 418}',
    16: '{"timestamp": "2026-03-01T10:00:00", "response_time": NaN}',
}


def messages(spark):
    rows = [(k, k % 12, "1.2.3.4", v, BROKER) for k, v in BODIES.items()]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_parse_keeps_valid_times_and_types_ints(spark):
    got = {r["msg_offset"]: r for r in parse_json_logs(messages(spark)).collect()}
    assert set(got) == {0, 1, 2, 15}
    assert got[0]["timestamp"] == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert (got[0]["method"], got[0]["endpoint"], got[0]["response_time"]) == ("get", "/api/x ", 0)
    assert got[1]["timestamp"] == dt.datetime(2026, 3, 1, 9, 0)
    assert (got[1]["status_code"], got[1]["response_time"], got[1]["bytes_sent"]) == (None, None, None)
    assert got[1]["user_id"] == "café"
    assert (got[2]["status_code"], got[2]["endpoint"]) == (404, "/single")
    assert got[15]["ip"] is None and got[15]["user_id"] == "" and got[15]["status_code"] is None


def test_quarantine_covers_every_dropped_message_once(spark):
    bad = {r["msg_offset"]: r["reason"] for r in quarantine_bad_messages(messages(spark)).collect()}
    assert bad == {
        3: "bad_time", 4: "bad_time", 5: "bad_time", 6: "bad_time", 14: "bad_time",
        7: "not_object", 8: "not_object", 9: "not_object", 10: "not_object",
        11: "not_object", 12: "not_object", 13: "not_object", 16: "not_object",
    }


def test_kept_and_quarantined_partition_the_topic(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        msgs = log_messages(spark, folder)
        kept = {r[0] for r in parse_json_logs(msgs).select("msg_offset").collect()}
        bad = {r[0] for r in quarantine_bad_messages(msgs).select("msg_offset").collect()}
        assert not kept & bad
        assert kept | bad == {r[0] for r in msgs.select("msg_offset").collect()}


def test_normalize_entries_accepts_aliases_and_epoch_millis(spark):
    got = {r["msg_offset"]: r for r in E.normalize_entries(messages(spark)).collect()}
    # Strict JSON objects only: single quotes, arrays, null, blanks and broken text are skipped.
    assert set(got) == {0, 1, 3, 4, 5, 6, 14, 15}  # 16 holds NaN, which strict JSON does not allow
    assert (got[0]["status"], got[0]["response_time"], got[0]["source"]) == (200, 0, "kafka-consumer")
    assert (got[1]["status"], got[1]["response_time"]) == (200, None)
    assert got[3]["timestamp"] == dt.datetime(2026, 3, 1, 10, 0, 0, 123456)
    assert (got[3]["status"], got[3]["response_time"], got[3]["user_id"], got[3]["session_id"]) == (502, 77, "acct-1", None)
    assert (got[4]["status"], got[4]["session_id"], got[4]["timestamp"]) == (201, "s-1", dt.datetime(2026, 3, 1, 10, 0))
    assert got[5]["timestamp"] == BROKER.replace(tzinfo=None)
    assert got[6]["timestamp"] == BROKER.replace(tzinfo=None)
    assert (got[15]["status"], got[15]["user_id"]) == (418, "acct-9")


def test_display_message_and_ids(spark):
    shown = E.display_entries(E.normalize_entries(messages(spark)))
    got = {r["msg_offset"]: r for r in shown.collect()}
    assert got[0]["message"] == "get /api/x  -> 200 0ms" and got[0]["level"] == "INFO"
    assert got[6]["message"] == "GET / -> 200 ms"
    assert got[3]["level"] == "ERROR" and got[3]["id"] == "-3"
    assert got[4]["id"] == "s-1-4"
    assert len({r["id"] for r in got.values()}) == len(got)


def entries_frame(spark, folder):
    return E.display_entries(E.normalize_entries(log_messages(spark, folder)))


def test_filters_feed_and_buffer_match_brute_force(spark, sf_dir):
    df = entries_frame(spark, sf_dir)
    pdf = pd.DataFrame([r.asDict() for r in df.collect()])
    ordered = pdf.sort_values(["timestamp", "msg_offset"])
    err = ordered[ordered["level"] == "ERROR"]
    got = [r["msg_offset"] for r in E.filter_logs(df, level="error", limit=7).collect()]
    assert got == list(err["msg_offset"][:7])
    words = ordered["message"].str.contains("anomaly|timeout|error", regex=True)
    feed = ordered[(ordered["level"] == "ERROR") | (ordered["response_time"] > 1000) | words]
    assert [r["msg_offset"] for r in E.anomaly_feed(df).collect()] == list(feed["msg_offset"][:50])
    newest = pdf.sort_values(["timestamp", "msg_offset"], ascending=False)
    assert [r["msg_offset"] for r in E.recent_logs(df, 25).collect()] == list(newest["msg_offset"][:25])
    none = E.filter_logs(df, source="other-source").collect()
    assert none == []


def half_up(total, n):
    return (2 * total + n) // (2 * n)


def test_live_aggregates_match_brute_force(spark, sf_dir):
    df = E.normalize_entries(log_messages(spark, sf_dir))
    pdf = pd.DataFrame([r.asDict() for r in df.collect()])
    pdf["lat0"] = pdf["response_time"].fillna(0).astype(int)

    # Server errors per endpoint.
    se = pdf[pdf["status"] >= 500].copy()
    se["ep"] = se["endpoint"].where(se["endpoint"].notna() & (se["endpoint"] != ""), "/unknown")
    want = {ep: (len(g), half_up(int(g["lat0"].sum()), len(g))) for ep, g in se.groupby("ep")}
    got = {r["endpoint"]: (r["error_count"], r["avg_response_time"]) for r in L.server_errors_by_endpoint(df).collect()}
    assert got == want

    # First ten users seen.
    pdf["u"] = pdf["user_id"].fillna("anonymous")
    pdf["s"] = pdf["session_id"].fillna("default")
    first = pdf.groupby("u")["msg_offset"].min().sort_values().index[:10]
    want = [(u, pdf[pdf["u"] == u]["s"].nunique(), int((pdf["u"] == u).sum())) for u in first]
    got = [(r["user_id"], r["sessions"], r["page_views"]) for r in L.user_activity(df).collect()]
    assert got == want

    # Latest ten minute buckets.
    pdf["minute"] = pdf["timestamp"].dt.strftime("%Y-%m-%d %H:%M")
    latest = sorted(pdf["minute"].unique())[-10:]
    want = []
    for m in latest:
        g = pdf[pdf["minute"] == m]
        want.append((m, len(g), int((g["status"] >= 500).sum()), half_up(int(g["lat0"].sum()), len(g))))
    got = [(r["hour"], r["total_requests"], r["errors"], r["avg_response_time"]) for r in L.minute_series(df).collect()]
    assert got == want

    # Snapshot at a moment inside the data.
    as_of = pdf["timestamp"].quantile(0.5).to_pydatetime().replace(tzinfo=dt.timezone.utc)
    naive = as_of.replace(tzinfo=None)
    upto = pdf[pdf["timestamp"] <= naive]
    last = upto[upto["timestamp"] > naive - dt.timedelta(seconds=60)]
    snap = L.live_metrics(df, as_of).first()
    assert snap["total_requests"] == len(upto)
    assert snap["total_errors"] == int((upto["status"] >= 500).sum())
    assert abs(snap["events_per_sec"] - len(last) / 60) < 1e-12
    sessions = last["session_id"].nunique() + int(last["session_id"].isna().any())
    assert snap["active_sessions"] == sessions
    if len(last):
        assert snap["avg_response_time"] == half_up(int(last["lat0"].sum()), len(last))


def test_sliding_live_windows_match_brute_force(spark, small_dir):
    df = E.normalize_entries(log_messages(spark, small_dir))
    pdf = pd.DataFrame([r.asDict() for r in df.collect()])
    epoch = pd.Timestamp("1970-01-01")
    want = {}
    for _, r in pdf.iterrows():
        secs = (r["timestamp"] - epoch).total_seconds()
        last_start = int(secs // 5) * 5
        for k in range(12):
            want.setdefault(last_start - 5 * k, []).append(r)
    got = {r["window_start"]: r for r in L.sliding_live_metrics(df).collect()}
    assert len(got) == len(want)
    for start, rows in want.items():
        g = pd.DataFrame(rows)
        key = (epoch + pd.Timedelta(seconds=start)).to_pydatetime()
        r = got[key]
        lat = int(g["response_time"].fillna(0).sum())
        assert (r["requests"], r["errors"]) == (len(g), int((g["status"] >= 500).sum()))
        assert r["avg_response_time"] == half_up(lat, len(g))
        assert r["active_sessions"] == g["session_id"].nunique() + int(g["session_id"].isna().any())
