"""Validations of the costing queue and of the daily closes.

Each returns every offending row in one shape, (check, store_no, goods_id,
ref, detail), so checks union into one report and a pipeline can stop when
the report is not empty, instead of failing on the first problem found.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.codes import code
from lotbook.operators import ledger as L
from lotbook.operators.conversion import live_recipes, open_split_sales, stock_available
from lotbook.operators.scan import prefix_sums

VIOLATION_COLUMNS = ["check", "store_no", "goods_id", "ref", "detail"]


def _v(df: DataFrame, check: str, ref: Column, detail: Column | None = None) -> DataFrame:
    return df.select(F.lit(check).alias("check"), F.col("store_no").cast("string").alias("store_no"),
                     F.col("goods_id").cast("bigint").alias("goods_id"), ref.cast("string").alias("ref"),
                     (F.lit(None) if detail is None else detail).cast("string").alias("detail"))


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def check_demand(demand: DataFrame, lots: DataFrame, stores: DataFrame, goods: DataFrame,
                 goods_parts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Queue problems: blank store; DC sale without a bin; DC sale demand beyond its bin's stock;
    split goods whose parents cannot cover the shortfall; split shortfalls without a live recipe."""
    d = demand.withColumn("store_no", code("store_no")).withColumn("bin_no", code("bin_no"))
    out = [_v(d.filter(_blank(F.col("store_no"))), "blank store", F.col("demand_id"))]
    dcs = L.dc_sites(stores, live_only=False)
    open_dc = (d.join(dcs, "store_no", "left_semi")
               .filter((F.col("move_type") == "3") & F.col("lot_id").isNull() & (F.col("open_qty") < 0)))
    out.append(_v(open_dc.filter(_blank(F.col("bin_no"))), "DC sale without bin", F.col("demand_id")))
    binned = open_dc.filter(~_blank(F.col("bin_no"))).withColumn("need", -F.col("open_qty"))
    run = prefix_sums(binned.select("demand_id", "store_no", "goods_id", "bin_no", "need"),
                      ["store_no", "goods_id", "bin_no"], [F.col("demand_id")], {"running": F.col("need")}, partitions)
    stock = (lots.filter(F.col("available") > 0).withColumn("store_no", code("store_no"))
             .withColumn("bin_no", code("bin_no")).groupBy("store_no", "goods_id", "bin_no")
             .agg(F.sum("available").alias("stock")))
    over = run.join(stock, ["store_no", "goods_id", "bin_no"], "left").filter(
        F.col("running") > F.coalesce(F.col("stock"), F.lit(0)))
    out.append(_v(over, "DC demand above bin stock", F.col("demand_id"),
                  F.concat_ws(" ", F.lit("bin"), F.col("bin_no"), F.lit("needs"), F.col("running").cast("string"),
                              F.lit("holds"), F.coalesce(F.col("stock"), F.lit(0)).cast("string"))))
    # Split children: need beyond their own stock and beyond what all parents could yield.
    s = open_split_sales(demand, goods)
    short = (s.groupBy("store_no", "goods_id").agg(F.sum("need").alias("need"))
             .join(stock_available(lots), ["store_no", "goods_id"], "left")
             .withColumn("short", F.col("need") - F.coalesce(F.col("stock"), F.lit(0)))
             .filter(F.col("short") > 0))
    recipes = live_recipes(goods_parts)
    parent_stock = stock_available(lots).withColumnRenamed("goods_id", "parent_id")
    yield_ = (short.join(recipes, "goods_id", "left")
              .join(parent_stock.withColumnRenamed("stock", "_ps"), ["store_no", "parent_id"], "left")
              .groupBy("store_no", "goods_id", "short")
              .agg(F.count("parent_id").alias("_recipes"),
                   F.sum(F.coalesce(F.col("_ps"), F.lit(0)) * F.coalesce(F.col("ratio"), F.lit(0))).alias("_yield")))
    out.append(_v(yield_.filter(F.col("_recipes") == 0), "split request without recipe", F.lit(None),
                  F.concat(F.lit("short "), F.col("short").cast("string"))))
    out.append(_v(yield_.filter((F.col("_recipes") > 0) & (F.coalesce(F.col("_yield"), F.lit(0)) < F.col("short"))),
                  "split goods still short", F.lit(None),
                  F.concat(F.lit("short "), F.col("short").cast("string"), F.lit(", parents yield "),
                           F.coalesce(F.col("_yield"), F.lit(0)).cast("string"))))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def check_store_close(entries: DataFrame, concession_sales: DataFrame, settlements: DataFrame, day) -> DataFrame:
    """Close problems: concession sales on a day without any concession settlement; entries
    without a contract; more than one vendor on one ledger key (store, contract, goods, tax)."""
    d = F.lit(L.as_date(day))
    settled = settlements.filter(F.col("biz_date") == d).limit(1).count() > 0
    conc = (concession_sales.groupBy("store_no").agg(F.count(F.lit(1)).alias("_n"))
            .filter(F.lit(not settled)).withColumn("goods_id", F.lit(None)))
    out = [_v(conc, "concession sales without settlement", F.lit(None),
              F.concat(F.col("_n").cast("string"), F.lit(" concession keys")))]
    out.append(_v(entries.filter(_blank(F.col("contract_no"))), "entry without contract", F.col("entry_type"),
                  F.concat(F.lit("vendor "), F.col("vendor_id").cast("string"))))
    two = (entries.groupBy("store_no", "contract_no", "goods_id", "tax")
           .agg(F.countDistinct("vendor_id").alias("_vendors"), F.collect_set("vendor_id").alias("_vs"))
           .filter(F.col("_vendors") > 1))
    out.append(_v(two, "two vendors on one key", F.col("contract_no"),
                  F.concat_ws(",", F.sort_array(F.col("_vs")).cast("array<string>"))))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def check_dc_close(movements: DataFrame, lots: DataFrame, stores: DataFrame, day,
                   dc_ledger: DataFrame | None = None, run_log: DataFrame | None = None) -> DataFrame:
    """DC close problems: the day's DC movements or non-empty DC lots without a bin; and, when
    earlier closes are known from the published ledger or the log, no close of the day before."""
    dd = L.as_date(day)
    m = L.dc_movements(movements, stores, dd)
    out = [_v(m.filter(_blank(F.col("bin_no"))), "DC movement without bin", F.col("movement_id"),
              F.concat(F.lit("type "), F.col("move_type")))]
    lt = (lots.withColumn("store_no", code("store_no")).join(L.dc_sites(stores), "store_no", "left_semi")
          .filter((L.lot_balance() != 0) & _blank(F.col("bin_no"))))
    out.append(_v(lt, "DC lot without bin", F.col("lot_id"), F.concat(F.lit("balance "),
                                                                         L.lot_balance().cast("string"))))
    prev = F.lit(dd - dt.timedelta(days=1))
    closed = [x.select(F.col(c).alias("_closed")).filter(F.col("_closed") <= prev) for x, c in (
        (dc_ledger, "biz_date"), (None if run_log is None else run_log.filter("step = 'dc_close'"), "run_date"))
        if x is not None]
    latest = [x.agg(F.max("_closed")).first()[0] for x in closed]
    latest = max((x for x in latest if x), default=None)
    if latest is not None and latest < dd - dt.timedelta(days=1):
        miss = movements.sparkSession.range(1).select(F.lit(None).cast("string").alias("store_no"),
                                                      F.lit(None).cast("bigint").alias("goods_id"))
        out.append(_v(miss, "previous DC close missing", F.lit(None), F.lit(f"last closed {latest}")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res
