"""Daily close of distribution centres: the bin ledger of a day and its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import close as C
from lotbook.operators import dc_close as DC
from lotbook.operators import ledger as L
from lotbook.sources.tables import Tables

CLOSE_DAY = dt.date(2026, 12, 15)


def _day_moves(t: Tables, day) -> DataFrame:
    d = L.as_date(day)
    return DC.prepare_movements(t.movements, t.stores, F.col("biz_date") == F.lit(d),
                                L.dc_cost_recovery(t.movements, t.lots, t.stores, d))


def _day_entries(t: Tables, day) -> DataFrame:
    return DC.movement_entries(_day_moves(t, day), t.demand, t.get("transfer_docs"))


def dc_adjustments(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """DC overages and losses (07.1, provisional side reversed at its bin) and their reason memos."""
    t = Tables(spark, tables_dir)
    adj = _day_entries(t, day).filter(F.col("entry_type") == "07")
    return adj.unionByName(DC.reason_entries(_day_moves(t, day), t.demand, t.get("adjustment_docs")))


def dc_returns_transfers(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """DC vendor returns (05.1), store returns in (05.2), transfers in (06.1) and out (06.2)."""
    t = Tables(spark, tables_dir)
    return _day_entries(t, day).filter(F.col("entry_type").isin("05", "06"))


def dc_customer_returns(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Customer returns on sales-return documents, negated into sales (02) and returns (22)."""
    t = Tables(spark, tables_dir)
    return DC.customer_return_entries(_day_moves(t, day), t.demand, t.get("transfer_docs"),
                                      t.get("wholesale_lines"))


def dc_closing(spark: SparkSession, tables_dir: str, day=CLOSE_DAY, closing: str = "auto") -> DataFrame:
    """DC opening (01.1), closing (01.2) and system adjustment (07.2) per key and bin."""
    t = Tables(spark, tables_dir)
    e = DC.close_range(t, day, day, closing)
    return e.filter(F.col("entry_type") == "01").unionByName(
        e.filter((F.col("entry_type") == "07") & ((F.col("qty2") != 0) | (F.col("amount2") != 0)
                                                   | (F.col("net2") != 0))))


def dc_daily_ledger(spark: SparkSession, tables_dir: str, day=CLOSE_DAY, closing: str = "auto") -> DataFrame:
    """The DC ledger of the day with category, contract mode and goods price, summed by bin."""
    t = Tables(spark, tables_dir)
    return DC.dc_ledger(DC.close_range(t, day, day, closing), t.goods, t.contracts)


def dc_consolidate(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """The DC ledger of the day summed over bins into the shared ledger's shape."""
    return DC.consolidate(dc_daily_ledger(spark, tables_dir, day))


def dc_daily_close(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """The DC bin ledger of the day; :func:`run_dc_daily_close` also writes its consolidation."""
    return dc_daily_ledger(spark, tables_dir, day)


def run_dc_daily_close(spark: SparkSession, tables_dir: str, out_dir: str, day=CLOSE_DAY) -> None:
    """Write the day's DC ledger and its consolidation as date partitions (a rerun replaces the day)."""
    dc = dc_daily_ledger(spark, tables_dir, day).checkpoint()
    root = out_dir.rstrip("/")
    C.publish(dc, f"{root}/dc_ledger")
    C.publish(DC.consolidate(dc), f"{root}/dc_consolidated")
