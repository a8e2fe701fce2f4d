"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

from supplyscope.sources.tables import INPUT_TABLES


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def assert_same_rows(spark_df, duck_rel, digits: int = 6, columns_exact: bool = True):
    s_cols = spark_df.columns
    d_cols = [d[0] for d in duck_rel.description]
    if columns_exact:
        assert s_cols == d_cols, (s_cols, d_cols)
    s_rows = Counter(tuple(_norm(v, digits) for v in r) for r in spark_df.collect())
    d_rows = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rel.fetchall())
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    assert not only_s and not only_d, (
        f"{sum(only_s.values())} rows only in Spark, e.g. {list(only_s)[:3]}; "
        f"{sum(only_d.values())} only in SQL, e.g. {list(only_d)[:3]}")
