"""Property tests: column functions against plain-Python versions on generated inputs.

Each property batches all generated cases into one DataFrame, so a run costs
one Spark job per property.
"""

from __future__ import annotations

import datetime as dt
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logbeacon.functions.arith import mean_half_up
from logbeacon.functions.timeparse import iso_timestamp
from logbeacon.operators.scoring import rule_scores

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d{1,6}))?(Z|([+-])(\d{2}):(\d{2}))?$")


def python_iso(text: str):
    """Expected parse: strict ISO-8601 with optional fraction and offset, as naive UTC."""
    m = ISO.match(text)
    if not m:
        return None
    year, month, day, hour, minute, second = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(8) or "").ljust(6, "0") or 0)
    try:
        t = dt.datetime(year, month, day, hour, minute, second, micros)
    except ValueError:
        return None
    if m.group(10):
        oh, om = int(m.group(11)), int(m.group(12))
        if oh > 18 or om > 59 or (oh == 18 and om > 0):
            return "skip"
        sign = 1 if m.group(10) == "+" else -1
        t = t - sign * dt.timedelta(hours=oh, minutes=om)
    return t


def digits(n: int, lo: int, hi: int):
    """Zero-padded n-digit numbers from lo to hi."""
    return st.integers(lo, hi).map(lambda v: str(v).zfill(n))


def iso_texts():
    fraction = st.one_of(st.just(""), st.integers(1, 7).flatmap(lambda n: digits(n, 0, 10**n - 1).map(lambda d: "." + d)))
    zone = st.one_of(st.just(""), st.just("Z"), st.tuples(st.sampled_from("+-"), digits(2, 0, 14), st.sampled_from(["00", "30", "45"])).map(
        lambda z: f"{z[0]}{z[1]}:{z[2]}"))
    shaped = st.tuples(digits(4, 1971, 2099), digits(2, 0, 13), digits(2, 0, 32), digits(2, 0, 24), digits(2, 0, 60),
                       digits(2, 0, 60), fraction, zone, st.sampled_from(["T", "T", "T", " ", "t"])).map(
        lambda p: f"{p[0]}-{p[1]}-{p[2]}{p[8]}{p[3]}:{p[4]}:{p[5]}{p[6]}{p[7]}")
    return st.one_of(shaped, st.text(max_size=12))


@SETTINGS
@given(st.lists(iso_texts(), min_size=1, max_size=200))
def test_iso_parser_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", iso_timestamp("t").alias("p")).collect()}
    for text in texts:
        want = python_iso(text)
        if want != "skip":
            assert got[text] == want, text


def python_rule(status, latency):
    ladder = [
        (status is not None and status >= 500, 0.9, "CRITICAL_ERROR"),
        (latency is not None and latency > 2000, 0.8, "VERY_SLOW_RESPONSE"),
        (latency is not None and latency > 1000, 0.6, "SLOW_RESPONSE"),
        (status is not None and status >= 400, 0.5, "ERROR"),
        (latency is not None and latency > 500, 0.3, "MEDIUM_RESPONSE"),
    ]
    score, kind = next(((s, k) for hit, s, k in ladder if hit), (0.1, "NORMAL"))
    confidence = "high" if score > 0.8 else "medium" if score > 0.5 else "low"
    return score, kind, score > 0.5, confidence


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 700)), st.one_of(st.none(), st.integers(0, 40000))),
                min_size=1, max_size=300))
def test_rule_ladder_matches_python(spark, pairs):
    df = spark.createDataFrame([(i, s, r) for i, (s, r) in enumerate(pairs)], "i int, status_code int, response_time int")
    for row in rule_scores(df).collect():
        want = python_rule(row["status_code"], row["response_time"])
        assert (row["anomaly_score"], row["anomaly_type"], row["is_anomaly"], row["ml_confidence"]) == want


def python_half_up(total: int, n: int, digits: int):
    q = Fraction(total, n) * 10**digits
    rounded = int(q + Fraction(1, 2)) if q >= 0 else -int(-q + Fraction(1, 2))
    return Fraction(rounded, 10**digits)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**15), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_half_up_means_are_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "total long, n long")
    rows = df.select(
        "total", "n",
        mean_half_up(F.col("total"), F.col("n")).alias("m0"),
        mean_half_up(F.col("total"), F.col("n"), 2).alias("m2"),
    ).collect()
    for r in rows:
        assert r["m0"] == python_half_up(r["total"], r["n"], 0)
        assert abs(Fraction(r["m2"]) - python_half_up(r["total"], r["n"], 2)) <= Fraction(1, 10**12) * max(1, r["m2"])


def json_value():
    return st.one_of(
        st.none(),
        st.integers(-(2**31), 2**31 - 1),
        st.integers(2**31, 2**40),
        st.integers(0, 999).map(str),
        st.floats(allow_nan=False, allow_infinity=False, width=32),
        st.booleans(),
        st.text(max_size=6),
    )


def python_int(body: dict, *names):
    for name in names:
        v = body.get(name)
        if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31:
            return v
    return None


def python_text(body: dict, *names):
    """First present, non-empty text value."""
    for name in names:
        v = body.get(name)
        if v is not None and v != "":
            return v
    return None


@SETTINGS
@given(st.lists(st.fixed_dictionaries({}, optional={
    **{name: json_value() for name in ("status_code", "status", "response_time", "responseTime")},
    **{name: st.one_of(st.none(), st.text(max_size=6)) for name in ("user_id", "userId", "session_id", "sessionId")},
}), min_size=1, max_size=60))
def test_lenient_entries_follow_the_field_rules(spark, bodies):
    import json

    from logbeacon.operators.entries import normalize_entries
    from logbeacon.schema import MESSAGE_SCHEMA

    broker = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, 0, None, json.dumps(b), broker) for i, b in enumerate(bodies)]
    got = {r["msg_offset"]: r for r in normalize_entries(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    assert set(got) == set(range(len(bodies)))
    for i, body in enumerate(bodies):
        r = got[i]
        status = python_int(body, "status_code", "status")
        assert r["status"] == (200 if status is None else status)
        assert r["response_time"] == python_int(body, "response_time", "responseTime")
        for field, alias in (("user_id", "userId"), ("session_id", "sessionId")):
            assert r[field] == python_text(body, field, alias), (field, body)
        assert r["timestamp"] == broker.replace(tzinfo=None)
