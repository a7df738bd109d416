"""Comparing a Spark result with the rows of a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("purchases", "customers", "model_fits", "csv_lines", "receipts")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns, digits):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x, digits) for x in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 12, ordered_by=None):
    """Equal as multisets of rows (doubles compared to ``digits`` significant digits).

    With ``ordered_by``, the Spark rows must also be non-decreasing in that
    column (nulls last).
    """
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert [c.lower() for c in columns] == [c.lower() for c in expected.columns], (
        columns,
        list(expected.columns),
    )
    expected = expected.copy()
    expected.columns = columns
    g = _rows(got, columns, digits)
    e = _rows(expected, columns, digits)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    gs, es = sorted(g, key=_sort_key), sorted(e, key=_sort_key)
    for a, b in zip(gs, es):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
    if ordered_by:
        idx = columns.index(ordered_by)
        vals = [r[idx] for r in g]
        seen_null = False
        prev = None
        for v in vals:
            if v is None:
                seen_null = True
                continue
            assert not seen_null, "non-null after null"
            assert prev is None or prev <= v, "not ordered"
            prev = v
