"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in row) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in range(len(cols))) for r in rows]


def assert_same(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-6):
    cols, got = spark_rows(spark_df)
    want_cols, want = duckdb_result(tables_dir, sql)
    assert want_cols == cols, (want_cols, cols)
    assert len(got) == len(want), (len(got), len(want))
    got_s = sorted(got, key=_key)
    want_s = sorted(want, key=_key)
    bad = []
    for g, w in zip(got_s, want_s):
        if g != w:
            same = len(g) == len(w) and all(
                a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) <= float_tol * max(1.0, abs(b)))
                for a, b in zip(g, w)
            )
            if not same:
                bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
