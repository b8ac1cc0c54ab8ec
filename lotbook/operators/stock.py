"""Stock reports from lots and the movement journal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.codes import code
from lotbook.functions.money import MONEY, QTY, value


def lot_balance():
    return F.col("available") + F.col("locked") - F.col("pending")


def stock_on_hand(lots: DataFrame) -> DataFrame:
    """Balance, value at lot cost and number of non-empty lots per store and goods."""
    bal = lot_balance()
    return (lots.withColumn("store_no", code("store_no")).groupBy("store_no", "goods_id").agg(
        F.sum(bal).cast(QTY).alias("qty"), F.sum(value(bal, F.col("price"))).cast(MONEY).alias("value"),
        F.count(F.when(bal != 0, F.lit(1))).alias("lots")))


def provisional_exposure(lots: DataFrame) -> DataFrame:
    """Oversold stock awaiting true-up per store and goods, at the estimated cost."""
    p = lots.filter(F.col("pending") > 0).withColumn("store_no", code("store_no"))
    est = value(F.col("pending"), F.coalesce(F.col("pending_price"), F.col("price")))
    return p.groupBy("store_no", "goods_id").agg(
        F.count(F.lit(1)).alias("lots"), F.sum("pending").cast(QTY).alias("pending_qty"),
        F.sum(est).cast(MONEY).alias("pending_value"), F.min("lot_date").alias("oldest_lot_date"))


def movement_day_summary(movements: DataFrame) -> DataFrame:
    """Count, quantity, cost value and amount per day, store and movement type."""
    m = movements.withColumn("store_no", code("store_no"))
    return m.groupBy("biz_date", "store_no", "move_type").agg(
        F.count(F.lit(1)).alias("movements"), F.sum("qty").cast(QTY).alias("qty"),
        F.sum(value(F.col("qty"), F.col("price"))).cast(MONEY).alias("value"),
        F.sum("amount").cast(MONEY).alias("amount"))


def category_margin_day(cost_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Revenue, cost and margin of costed sales per day, store and category."""
    from lotbook.operators.intake import distinct_receipts
    r = distinct_receipts(receipts).select("receipt_id", code("store_no").alias("store_no"))
    cl = cost_lines.filter(~((F.col("sort") == 0) & (F.col("mode") == "5"))).join(r, "receipt_id", "left")
    return cl.groupBy("biz_date", "store_no", "category_no").agg(
        F.sum("qty").cast(QTY).alias("qty"), F.sum("amount").cast(MONEY).alias("amount"),
        F.sum("cost").cast(MONEY).alias("cost"),
        F.sum(F.when(F.col("cost").isNotNull(), F.col("amount") - F.col("cost"))).cast(MONEY).alias("margin"))


def concession_settlement(cost_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """What each concession or counter vendor is due per day, store and contract.

    Sums the commission-costed lines (modes 2 and 3) by the day they were
    taken in: quantity, sales, the vendor's share (their cost) and the
    store's commission (sales less that share).
    """
    from lotbook.operators.intake import distinct_receipts
    r = distinct_receipts(receipts).select("receipt_id", code("store_no").alias("store_no"))
    cl = (cost_lines.filter(F.col("mode").isin("2", "3")).drop("store_no")
          .withColumn("contract_no", code("contract_no")).join(r, "receipt_id", "left"))
    return cl.groupBy("biz_date", "store_no", "vendor_id", "contract_no", "mode").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast(QTY).alias("qty"),
        F.sum("amount").cast(MONEY).alias("sales"), F.sum("cost").cast(MONEY).alias("vendor_due"),
        (F.sum("amount") - F.sum("cost")).cast(MONEY).alias("commission"))
