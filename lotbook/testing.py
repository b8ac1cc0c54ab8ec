"""Cross-checking a Spark job against SQL over the same Parquet folder.

Used by the test suite and by anyone porting a report: run the job, run the
SQL in DuckDB with one view per table, and compare the two row sets exactly.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import DataFrame


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df: DataFrame, sql: str, tables_dir: str, max_report: int = 5) -> list[str]:
    """Differences between the job's rows and the SQL's rows; empty when equal."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} sql {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:max_report]
    only_b = [r for r in b if r not in sa][:max_report]
    for r in only_a:
        problems.append(f"only in spark: {r}")
    for r in only_b:
        problems.append(f"only in sql: {r}")
    return problems
