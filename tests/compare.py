"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re
from collections import Counter

import duckdb

TABLES = ["play_log", "song_catalog", "log_lines", "csv_lines", "catalog_files"]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return repr(float(v))
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, show: int = 5) -> str:
    """Empty string when equal; otherwise a short description of the differences."""
    got, want = rows_of_spark(df), rows_of_sql(con, sql)
    if got == want:
        return ""
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (
        f"spark rows {sum(got.values())}, sql rows {sum(want.values())}\n"
        f"only in spark: {extra}\nonly in sql: {missing}"
    )


def first_step(df) -> str:
    """The first operator above the scan that keeps rows: a sort, an aggregate or a shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"(Sort|HashAggregate|Exchange)\b", plan[: plan.index("FileScan")])[-1]
