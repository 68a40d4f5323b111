"""Comparing a report with the DuckDB SQL that states it, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("feed_messages", "timeline_statuses", "sentiment_corpus", "archived_posts",
          "stream_commits")


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def compare(df: DataFrame, base: str, sql: str, limit_report: int = 5) -> list[str]:
    """Differences between ``df`` and the SQL result (empty when equal)."""
    cols = df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    dcols, rows = duck_rows(base, sql)
    missing = [c for c in cols if c not in dcols]
    if missing:
        return [f"columns missing from the SQL result: {missing}"]
    idx = [dcols.index(c) for c in cols]
    want = Counter(tuple(norm(r[i]) for i in idx) for r in rows)
    problems = []
    extra = got - want
    lost = want - got
    if extra or lost:
        problems.append(f"{sum(extra.values())} unexpected, {sum(lost.values())} missing rows")
        for row in list(extra)[:limit_report]:
            problems.append(f"  unexpected {row!r}"[:400])
        for row in list(lost)[:limit_report]:
            problems.append(f"  missing    {row!r}"[:400])
    return problems
