"""Comparing a Spark job with its SQL statement run by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb

from recordweave.sources.schemas import SCHEMAS

SPARK_TO_DUCK = {
    "int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR", "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP", "date": "DATE", "double": "DOUBLE",
}


def duck_connection(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def spark_types(df):
    out = []
    for f in df.schema.fields:
        s = f.dataType.simpleString()
        out.append(s.upper().replace("DECIMAL", "DECIMAL") if s.startswith("decimal") else SPARK_TO_DUCK.get(s, s))
    return out


def duck_types(con, sql):
    rel = con.sql(sql)
    return [str(t) for t in rel.types]


def compare(df, con, sql):
    """Assert equal column names, types and rows (order-insensitive); return the row count."""
    rel = con.sql(sql)
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    assert spark_types(df) == duck_types(con, sql)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        g, w = set(got), set(want)
        extra, missing = sorted(g - w, key=_key)[:5], sorted(w - g, key=_key)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; unexpected {extra}; missing {missing}")
    return len(got)
