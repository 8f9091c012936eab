"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def normal_rows(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 9, ordered: bool = False) -> None:
    names, expected = duckdb_rows(folder, sql)
    got = spark_df.collect()
    assert spark_df.columns == names, (spark_df.columns, names)
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        e = [tuple(_norm(v, digits) for v in r) for r in expected]
        assert g == e
        return
    g, e = normal_rows(got, digits), normal_rows(expected, digits)
    assert len(g) == len(e), (len(g), len(e))
    assert g == e, [x for x in zip(g, e) if x[0] != x[1]][:5]
