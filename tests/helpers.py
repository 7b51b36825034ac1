"""Shared checks: run DuckDB SQL over an extract and compare result sets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from certloom.sources.schemas import LANDED, LOGS


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED | LOGS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def normalise(rows, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in rows),
        key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t),
    )


def _same_row(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()], cols


def assert_same(spark_df, con, sql):
    srows = spark_rows(spark_df)
    drows, dcols = duck_rows(con, sql)
    assert list(spark_df.columns) == dcols, (spark_df.columns, dcols)
    s, d = normalise(srows, dcols), normalise(drows, dcols)
    assert len(s) == len(d), (len(s), len(d))
    mismatches = [(a, b) for a, b in zip(s, d) if not _same_row(a, b)]
    assert not mismatches, mismatches[:5]
