"""Comparing a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLE_NAMES = ["quake_events", "network_events", "feed_responses", "catalog_pages",
               "region_placemarks"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(f"{float(v):.9g}")
    return v


def normalise(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    if not ordered:
        out.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
