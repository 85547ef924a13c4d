"""Helpers for comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("fetch_results", "page_archive", "link_feed", "seen_urls", "start_urls", "robots_rules", "crawl_runs")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every crawl table of ``tables_dir`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def spark_rows(df) -> list[tuple]:
    """Collected rows of a Spark DataFrame (session time zone UTC), normalised."""
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _key(row: tuple):
    return tuple((x is None, repr(x)) for x in row)


def diff(expected: list[tuple], actual: list[tuple], ordered: bool = False) -> tuple[list, list]:
    """(missing, extra) rows of ``actual`` against ``expected`` as multisets (or sequences)."""
    if ordered:
        if expected == actual:
            return [], []
        n = next((i for i, (a, b) in enumerate(zip(expected, actual)) if a != b), min(len(expected), len(actual)))
        return expected[n:n + 3], actual[n:n + 3]
    from collections import Counter

    e, a = Counter(expected), Counter(actual)
    return sorted((e - a).elements(), key=_key), sorted((a - e).elements(), key=_key)
