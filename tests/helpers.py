"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "sync_runs", "origin_files", "landing_files", "fetch_ledger_log", "upload_ledger_log",
    "bucket_objects", "missing_lines", "state_docs", "error_lines",
)
LIBRARY = Path(__file__).resolve().parents[1] / "feedsync"


def sql_files() -> dict[str, Path]:
    """Every check written as '<query>.sql' inside the library."""
    return {p.stem: p for p in sorted(LIBRARY.rglob("*.sql"))}


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df, columns) -> list[tuple]:
    return normalized(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def diff(expected: list[tuple], got: list[tuple], limit: int = 8) -> str:
    from collections import Counter

    e, g = Counter(expected), Counter(got)
    missing = list((e - g).elements())[:limit]
    extra = list((g - e).elements())[:limit]
    return f"missing {len(list((e - g).elements()))}: {missing}\nextra {len(list((g - e).elements()))}: {extra}"
