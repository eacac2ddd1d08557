"""Helpers to compare a query's result with reference SQL run in DuckDB.

Both sides are turned into sorted lists of rows with floating values rounded,
so the comparison is of multisets and ignores row order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pyarrow.parquet as pq


def duckdb_views(con, tables_dir: str, names) -> None:
    """Register each Parquet table of ``tables_dir`` as a view under its name."""
    for name in names:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")


def table_names(tables_dir: str, names) -> list[str]:
    out = []
    for n in names:
        try:
            pq.read_schema(f"{tables_dir}/{n}.parquet")
            out.append(n)
        except (FileNotFoundError, OSError):
            pass
    return out


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duckdb_rows(con, sql: str, columns=None) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def diff(a, b, limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} vs {len(b)} rows; only in query: {only_a}; only in SQL: {only_b}"
