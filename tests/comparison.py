"""Helpers to compare a job's DataFrame with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import pandas as pd


def duckdb_frame(sql: str, folder: str, tables: list[str]) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    import numpy as np

    if v is None:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        return None if math.isnan(v) else v
    if not isinstance(v, (str, bytes)) and pd.isna(v):
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def compare(spark_df, ref: pd.DataFrame, key: list[str] | None = None,
            rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between a Spark result and a reference frame (empty when equal)."""
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    problems = []
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    g = rows_of(got, cols)
    r = rows_of(ref, cols)
    if len(g) != len(r):
        problems.append(f"row count {len(g)} != {len(r)}")
    kidx = [cols.index(k) for k in (key or cols)]

    def sk(row):
        return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6))
                     for v in (row[i] for i in kidx))

    g.sort(key=sk)
    r.sort(key=sk)
    for a, b in zip(g, r):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            problems.append(f"got {a}\nref {b}")
            if len(problems) > 5:
                break
    return problems
