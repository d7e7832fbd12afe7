"""Comparing a Spark result with the same query written in DuckDB SQL."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["region_codes", "crawl_pages", "saved_entries", "detail_lines", "geo_responses"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # The shift keeps means that end in a 5 from being rounded both ways.
        return round(v + 1.2e-11, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    got = rel.columns
    assert got == columns, f"columns differ: duckdb {got} vs spark {columns}"
    data = rel.fetchall()
    return rows_of([dict(zip(got, r)) for r in data], columns)


def assert_same(df, sql, tables_dir):
    cols, left = spark_rows(df)
    right = duck_rows(duck(tables_dir), sql, cols)
    if left != right:
        ls, rs = set(left), set(right)
        only_spark = [r for r in left if r not in rs][:5]
        only_duck = [r for r in right if r not in ls][:5]
        raise AssertionError(
            f"{len(left)} spark rows vs {len(right)} duckdb rows\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
        )
