"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import math
import os

import duckdb
import numpy as np

TABLES = (
    "persons", "products", "course_classes", "purchases", "course_access", "purchase_transactions",
    "activities", "scores", "legacy_scores", "product_lists", "assignment_lookup", "date_window",
)


def duck_connection(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    cols = df.columns
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"first differing row:\nspark  {a}\nduckdb {b}"
