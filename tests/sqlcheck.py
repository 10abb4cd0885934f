"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["flights", "airports", "airlines", "flight_events", "flight_files", "rotation_flights"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{files}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, rows


def assert_same(df, data_dir: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols
    got = [_norm(tuple(r)) for r in df.collect()]
    exp = [_norm(tuple(r)) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=repr), sorted(exp, key=repr)
    assert got == exp
