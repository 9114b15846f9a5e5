"""Comparing Spark results with DuckDB results as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("experiments", "runs", "run_tags", "run_params", "metric_log", "artifact_files",
          "target_experiments", "target_runs")


def duck(store_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v) or v == 0:
            return v
        return round(v, 9 - int(math.floor(math.log10(abs(v)))))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in rel.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, want = sql_rows(con, sql)
    assert list(df.columns) == cols
    got = rows(df)
    assert got == want, (f"only spark: {list((got - want).elements())[:3]}; "
                         f"only sql: {list((want - got).elements())[:3]}")
