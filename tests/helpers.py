"""Comparing Spark results with expected-result SQL run by DuckDB."""

import decimal
import math
import os

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6e}" if isinstance(v, float) else str(v)) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    exp = sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)
    assert df.columns == cols
    assert len(got) == len(exp)
    for g, e in zip(got, exp):
        assert all(_close(x, y) for x, y in zip(g, e)), (g, e)
