"""Comparing Spark results with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

TABLE_NAMES = [
    "raw_units", "raw_units_legacy", "unit_state", "saved_searches", "search_pages", "listing_pages",
]


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    import duckdb

    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(df, sql: str, tables_dir: str, drop: tuple[str, ...] = ()):
    """The Spark result and the SQL result hold the same rows, in any order."""
    cols, expected = duckdb_rows(sql, tables_dir)
    keep = [c for c in df.columns if c not in drop]
    assert [c for c in cols if c not in drop] == keep, (cols, keep)
    idx = [cols.index(c) for c in keep]
    expected = [tuple(r[i] for i in idx) for r in expected]
    actual = [tuple(r[c] for c in keep) for r in df.select(*keep).collect()]
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), (len(a), len(e))
    for x, y in zip(a, e):
        assert x == y, (x, y)
