"""Helpers to compare a job's rows with its reference SQL in DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(norm(x) for x in v.toArray().tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def sort_key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duckdb_rows(data_dir, sql_text):
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    cur = con.execute(sql_text)
    return [d[0] for d in cur.description], sorted((tuple(norm(v) for v in r) for r in cur.fetchall()), key=sort_key)


def spark_rows(df):
    return df.columns, sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)
