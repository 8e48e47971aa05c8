"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["bus_pings", "ping_lines", "vehicles", "bus_lines", "bus_stops", "pattern_stops"]


def duck(root):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_duck(con, sql, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def same_rows(spark_rows, duck_rows, ordered=False):
    if not ordered:
        spark_rows = sorted(spark_rows, key=repr)
        duck_rows = sorted(duck_rows, key=repr)
    return spark_rows == duck_rows


def diff(spark_rows, duck_rows, n=5):
    a = sorted(spark_rows, key=repr)
    b = sorted(duck_rows, key=repr)
    sa, sb = set(a), set(b)
    return {"spark_only": [r for r in a if r not in sb][:n], "duck_only": [r for r in b if r not in sa][:n],
            "counts": (len(a), len(b))}
