"""Compare Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from aerolake.plans.sql import reference_sql


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_reference(sf_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duck(sf_dir)
    rel = con.sql(reference_sql(name))
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, columns) -> list[tuple]:
    out = [tuple(_norm(r[c] if hasattr(r, "asDict") else r[i]) for i, c in enumerate(columns)) for r in rows]
    return sorted(out, key=_key)


def assert_same(spark_df, ref_columns: list[str], ref_rows: list[tuple], float_tol: float = 1e-6):
    cols = list(ref_columns)
    assert set(cols) <= set(spark_df.columns), (cols, spark_df.columns)
    got = normalized(spark_df.select(*cols).collect(), cols)
    want = normalized(ref_rows, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (c, g, w)
            else:
                assert a == b, (c, g, w)
