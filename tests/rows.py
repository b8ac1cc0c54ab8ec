"""Small hand-built tables for tests: rows given as dicts, missing fields null."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from lotbook.sources.schemas import SCHEMAS


def D(x) -> Decimal:
    return Decimal(str(x))


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, name: str, rows: list[dict]):
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    unknown = {k for r in rows for k in r} - set(schema.names)
    assert not unknown, f"{name}: unknown columns {unknown}"
    return spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in rows], schema)


def write_tables(spark, tables: dict[str, list[dict]], root: str | None = None) -> str:
    """Write each table as ``<root>/<name>.parquet``; returns the folder."""
    root = root or tempfile.mkdtemp(prefix="lotbook-test-")
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
    return root
