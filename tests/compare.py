"""Row-set comparison between a Spark DataFrame and a DuckDB query result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("app_snapshots", "export_batches", "export_files", "threshold_pairs")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, folder: str, sql: str, columns: list[str] | None = None) -> None:
    """The DataFrame's rows equal the SQL's rows as multisets (doubles to 9 digits)."""
    cols, expected = duck_rows(folder, sql)
    columns = columns or cols
    got = df.select(*columns).collect()
    idx = [cols.index(c) for c in columns]
    exp = [tuple(r[i] for i in idx) for r in expected]
    g, e = normalized(got), normalized(exp)
    if g != e:
        missing = list((e - g).elements())[:5]
        extra = list((g - e).elements())[:5]
        raise AssertionError(
            f"{sum(g.values())} rows vs {sum(e.values())} expected;\n"
            f"expected but missing: {missing}\nunexpected: {extra}"
        )
