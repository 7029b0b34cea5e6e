"""Comparison of Spark results with DuckDB reference SQL, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "logbeacon" / "plans" / "sql"
TABLES = ("request_logs", "log_messages", "model_centres", "sql_requests", "anomaly_reviews")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(spark_df, data_dir: str, sql: str, drop: tuple[str, ...] = ()):
    cols, expected = duck_rows(data_dir, sql)
    got_cols = [c for c in spark_df.columns if c not in drop]
    assert got_cols == [c for c in cols if c not in drop], (got_cols, cols)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    got = [tuple(r[c] for c in got_cols) for r in spark_df.collect()]
    exp = [tuple(r[i] for i in keep) for r in expected]
    cg, ce = canon(got), canon(exp)
    missing = ce - cg
    extra = cg - ce
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(exp)} expected; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
    return len(got)
