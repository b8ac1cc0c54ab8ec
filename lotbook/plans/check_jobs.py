"""Validation reports: every offending row, empty when the check passes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import checks as K
from lotbook.operators import close as C
from lotbook.operators import ledger as L
from lotbook.operators.intake import distinct_receipts
from lotbook.sources.tables import Tables

CLOSE_DAY = dt.date(2026, 12, 15)


def check_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the costing queue."""
    t = Tables(spark, tables_dir)
    return K.check_demand(t.demand, t.lots, t.stores, t.goods, t.goods_parts)


def check_store_close(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Problems in the store close of the day."""
    t = Tables(spark, tables_dir)
    d = L.as_date(day)
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") == F.lit(d))
    entries = C.movement_entries(moves)
    r = distinct_receipts(t.receipts, F.col("processed_date") == F.lit(d)).select("receipt_id")
    conc = (t.cost_lines.filter(F.col("mode").isin("2", "3")).join(r, "receipt_id", "left_semi")
            .join(distinct_receipts(t.receipts).select("receipt_id", F.rtrim("store_no").alias("store_no")),
                  "receipt_id"))
    return K.check_store_close(entries, conc, t.get("settlements"), d)


def check_dc_close(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Problems in the DC close of the day."""
    t = Tables(spark, tables_dir)
    ledger = t.get("dc_ledger") if t.has("dc_ledger") else None
    log = t.get("run_log") if t.has("run_log") else None
    return K.check_dc_close(t.movements, t.lots, t.stores, day, ledger, log)
