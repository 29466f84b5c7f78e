"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLES = ("transactions", "users", "cards", "devices", "payment_requests", "user_updates", "erasure_requests",
          "score_lookups", "risk_axes")


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize()
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def differences(spark_df, data_dir: str, sql: str, limit: int = 10):
    cols, rows = duck_rows(data_dir, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(_norm(v) for v in r) for r in rows]
    def key(r):
        return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in r)
    got.sort(key=key)
    want.sort(key=key)
    out = []
    if len(got) != len(want):
        out.append(("row count", len(got), len(want)))
    for a, b in zip(got, want):
        if not all(_same(x, y) for x, y in zip(a, b)):
            out.append((a, b))
            if len(out) >= limit:
                break
    return out


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y
