"""Multiset comparison of a Spark result with a DuckDB statement (test helper)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["user_reviews", "product_meta", "rec_requests"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    import decimal

    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    return v


def rows_of_spark(df, digits: int = 9) -> list:
    cols = df.columns
    return sorted((tuple(_norm(r[c], digits) for c in cols) for r in df.collect()), key=repr), cols


def rows_of_duck(con, sql: str, digits: int = 9) -> list:
    rel = con.sql(sql)
    cols = rel.columns
    return sorted((tuple(_norm(v, digits) for v in row) for row in rel.fetchall()), key=repr), cols


def compare(df, con, sql: str, digits: int = 9) -> str | None:
    """None when equal as multisets (floats to ``digits`` significant digits), else a message."""
    s, scols = rows_of_spark(df, digits)
    d, dcols = rows_of_duck(con, sql, digits)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duck={dcols}"
    if s == d:
        return None
    ss, dd = set(s), set(d)
    only_s = [r for r in s if r not in dd][:3]
    only_d = [r for r in d if r not in ss][:3]
    return f"rows differ: spark={len(s)} duck={len(d)}; only spark {only_s}; only duck {only_d}"
