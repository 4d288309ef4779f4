"""Helpers to compare a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ("invoice_lines_s1", "invoice_lines_s2", "line_arrivals", "transition_scenarios", "run_configs")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        p = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, str):
        return norm(float(v), digits)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in records)


def diff(spark_rows, duck_rows, digits: int = 6, show: int = 5) -> str:
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\n only spark: {only_a}\n only duckdb: {only_b}"


def compare(spark, job, sql: str, source_dir: str, digits: int = 6) -> str:
    df = job(spark, source_dir)
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    con = duck(source_dir)
    rel = con.sql(sql)
    dcols = rel.columns
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return f"columns differ: spark {cols} duckdb {dcols}"
    want = rel.fetchall()
    return diff(got, want, digits)
