"""Stock and sales monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import stock as S
from lotbook.plans.sqltext import m2, q3, val
from lotbook.sources.tables import Tables


def stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock balance and cost value per store and goods."""
    return S.stock_on_hand(Tables(spark, tables_dir).lots)


STOCK_ON_HAND_SQL = f"""
SELECT rtrim(store_no) AS store_no, goods_id,
       {q3('sum(available + locked - pending)')} AS qty,
       {m2(f"sum({val('available + locked - pending')})")} AS value,
       count(*) FILTER (WHERE available + locked - pending <> 0) AS lots
FROM lots GROUP BY rtrim(store_no), goods_id
"""


def provisional_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oversold stock awaiting true-up per store and goods."""
    return S.provisional_exposure(Tables(spark, tables_dir).lots)


PROVISIONAL_EXPOSURE_SQL = f"""
SELECT rtrim(store_no) AS store_no, goods_id, count(*) AS lots, {q3('sum(pending)')} AS pending_qty,
       {m2(f"sum({val('pending', 'coalesce(pending_price, price)')})")} AS pending_value,
       min(lot_date) AS oldest_lot_date
FROM lots WHERE pending > 0 GROUP BY rtrim(store_no), goods_id
"""


def movement_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement totals per day, store and movement type over the whole journal."""
    return S.movement_day_summary(Tables(spark, tables_dir).movements)


MOVEMENT_DAY_SUMMARY_SQL = f"""
SELECT biz_date, rtrim(store_no) AS store_no, move_type, count(*) AS movements,
       {q3('sum(qty)')} AS qty, {m2(f"sum({val('qty')})")} AS value, {m2('sum(amount)')} AS amount
FROM movements GROUP BY biz_date, rtrim(store_no), move_type
"""


def category_margin_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost and margin of costed sales per store, category and day."""
    t = Tables(spark, tables_dir)
    return S.category_margin_day(t.cost_lines, t.receipts).select(
        "biz_date", "store_no", "category_no", "qty", "amount", "cost", "margin")


CATEGORY_MARGIN_DAY_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, rtrim(store_no) AS store_no FROM receipts)
SELECT c.biz_date, r.store_no, c.category_no, {q3('sum(c.qty)')} AS qty, {m2('sum(c.amount)')} AS amount,
       {m2('sum(c.cost)')} AS cost,
       {m2('sum(CASE WHEN c.cost IS NOT NULL THEN c.amount - c.cost END)')} AS margin
FROM cost_lines c LEFT JOIN r ON r.receipt_id = c.receipt_id
WHERE NOT (c.sort = 0 AND c.mode = '5')
GROUP BY c.biz_date, r.store_no, c.category_no
"""


def concession_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concession and counter sales, vendor share and commission per day, store, vendor and contract."""
    t = Tables(spark, tables_dir)
    return S.concession_settlement(t.cost_lines, t.receipts)


CONCESSION_SETTLEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, rtrim(store_no) AS store_no FROM receipts)
SELECT c.biz_date, r.store_no, c.vendor_id, rtrim(c.contract_no) AS contract_no, c.mode, count(*) AS lines,
       {q3('sum(c.qty)')} AS qty, {m2('sum(c.amount)')} AS sales, {m2('sum(c.cost)')} AS vendor_due,
       {m2('sum(c.amount) - sum(c.cost)')} AS commission
FROM cost_lines c LEFT JOIN r ON r.receipt_id = c.receipt_id
WHERE c.mode IN ('2', '3')
GROUP BY c.biz_date, r.store_no, c.vendor_id, rtrim(c.contract_no), c.mode
"""
