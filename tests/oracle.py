"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["meter_readings", "meter_lines", "meter_devices", "device_configs", "heartbeats", "send_log"]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def norm(v):
    """Plain Python values: UTC-naive datetimes, floats for decimals."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(r):
    return tuple((x is None, str(x)) for x in r)


def assert_same(spark_df, tables_dir: str, sql: str, ordered: bool = False):
    """Spark rows equal DuckDB rows, floats to 1e-9 relative, as multisets unless ``ordered``."""
    got = spark_rows(spark_df)
    exp = duck_rows(tables_dir, sql)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(close(x, y) for x, y in zip(g, e)), f"{g} != {e}"
