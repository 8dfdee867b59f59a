"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("user_behavior", "behavior_feed", "text_lines", "pairs", "view_counts")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v, dates=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.date() if v == v.normalize() and dates else v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        return v.date() if dates and v.time() == datetime.time() else v
    if hasattr(v, "item"):
        return _norm(v.item(), dates)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(sorted(v, key=repr)) if v and isinstance(v[0], tuple) else tuple(v)
    return v


def rows(pdf: pd.DataFrame, columns, date_cols=()) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    flags = [c in date_cols for c in columns]
    return sorted((tuple(_norm(v, f) for v, f in zip(r, flags))
                   for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, sql: str, tables_dir: str, *, columns=None) -> int:
    got = spark_df.toPandas()
    want = duckdb_frame(sql, tables_dir)
    columns = list(columns or got.columns)
    assert list(got.columns) == columns, (list(got.columns), columns)
    date_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    g, w = rows(got, columns, date_cols), rows(want, columns, date_cols)
    assert len(g) == len(w), (len(g), len(w))
    diff = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diff, diff[:5]
    return len(g)
