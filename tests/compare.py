"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("grid_readings", "grid_payloads", "grid_zones")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        if math.isnan(f):
            return None
        return ("num", f)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, str(v[1]) if isinstance(v, tuple) and v[0] == "ts" else
                                   round(v[1], 6) if isinstance(v, tuple) else str(v))
        for v in row
    )


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and a[0] == "num" and isinstance(b, tuple) and b[0] == "num":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to a relative 1e-6), else a description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark={s_cols} duckdb={d_cols}"
    a = sorted(([_norm(v) for v in r] for r in s_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in d_rows), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark={len(a)} duckdb={len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        return f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={x} duckdb={y}" for x, y in bad[:limit])
    return None
