"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("log_entries", "csv_uploads", "entry_submissions", "learners", "report_requests", "category_presets")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def same_rows(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """Multiset comparison with floats rounded to 6 decimals; returns (ok, message)."""
    cols, expected = duck_rows(tables_dir, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: spark {got_cols} duckdb {cols}"
    got = Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())
    exp = Counter(tuple(_norm(v) for v in r) for r in expected)
    if got == exp:
        return True, f"{sum(got.values())} rows match"
    only_spark = list((got - exp).elements())[:5]
    only_duck = list((exp - got).elements())[:5]
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(exp.values())} rows; "
        f"only in spark {only_spark}; only in duckdb {only_duck}"
    )
