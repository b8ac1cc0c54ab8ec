"""Daily close of stores: the ledger of a day or a range of days, and its parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import close as C
from lotbook.operators import ledger as L
from lotbook.session import ensure_checkpoint_dir
from lotbook.plans.sqltext import div_round, m2, net, q3
from lotbook.sources.tables import Tables

CLOSE_DAY = dt.date(2026, 12, 15)
BACKFILL_FIRST = dt.date(2026, 12, 1)


def _day_entries(t: Tables, day) -> DataFrame:
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") == F.lit(L.as_date(day)))
    return C.movement_entries(moves)


def store_daily_close(spark: SparkSession, tables_dir: str, day=CLOSE_DAY, closing: str = "auto") -> DataFrame:
    """The store ledger of one day: openings, postings, closing, reconciliation and memo entries."""
    return C.close_range(Tables(spark, tables_dir), day, day, closing)


def store_daily_ledger(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """The store ledger of one day, summed by key, type, category, mode, price and promotion type."""
    return C.close_range(Tables(spark, tables_dir), day, day, "auto")


def ledger_backfill_range(spark: SparkSession, tables_dir: str, first=BACKFILL_FIRST,
                          last=CLOSE_DAY) -> DataFrame:
    """The store ledger of every day of a range, each day's closing the next day's opening."""
    return C.close_range(Tables(spark, tables_dir), first, last, "rollforward")


def ledger_opening(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Yesterday's closing balances that open the day (01.1), from the journal's running flows."""
    t = Tables(spark, tables_dir)
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") <= F.lit(L.as_date(day)))
    b = C.opening_and_rollforward(C.day_flows(C.movement_entries(moves)), day, day)
    return b.filter((F.col("entry_type") == "01") & ((F.col("qty1") != 0) | (F.col("amount1") != 0)
                                                     | (F.col("fin_amount1") != 0)))


def ledger_flows(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Opening, in and out of the day per ledger key."""
    t = Tables(spark, tables_dir)
    d = L.as_date(day)
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") <= F.lit(d))
    ent = C.movement_entries(moves)
    opening = C.opening_and_rollforward(C.day_flows(ent), d, d).filter(F.col("entry_type") == "01")
    return C.flow_table(ent.filter(F.col("biz_date") == F.lit(d)).unionByName(opening))


def closing_rollforward(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Closing (01.2) and system adjustment (07.2) by roll-forward."""
    t = Tables(spark, tables_dir)
    d = L.as_date(day)
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") <= F.lit(d))
    b = C.opening_and_rollforward(C.day_flows(C.movement_entries(moves)), d, d)
    return b.filter(~((F.col("entry_type") == "01") & (F.col("qty2") == 0) & (F.col("amount2") == 0)
                      & (F.col("fin_amount2") == 0)))


def closing_reconcile(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Closing (01.2) from lot valuation and the gap to opening + in - out as system adjustment (07.2)."""
    t = Tables(spark, tables_dir)
    d = L.as_date(day)
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") <= F.lit(d))
    flows = C.day_flows(C.movement_entries(moves))
    b = C.opening_and_rollforward(flows, d, d)
    return C.reconcile_closing(b, flows, C.valuation_with_fin(t.lots, t.stores, t.vendor_terms), d)


def ledger_concessions(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Concession sales of the day (02) with an equal purchase (04.1)."""
    t = Tables(spark, tables_dir)
    return C.concession_entries(t.cost_lines, t.receipts, t.get("settlements"), t.vendor_terms, day)


def ledger_adjustment_reasons(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Memo entries (71 to 74) explaining the day's overages and losses by reason."""
    t = Tables(spark, tables_dir)
    moves = C.prepare_movements(t.movements, t.demand, t.stores, F.col("biz_date") == F.lit(L.as_date(day)))
    return C.reason_entries(moves, t.demand, t.get("adjustment_docs"))


def ledger_rebates(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Unposted promotion rebates per paper, as the close of the day posts them (31.1)."""
    t = Tables(spark, tables_dir)
    return C.rebate_sums(t.get("rebates"), t.goods, t.contracts, t.store_goods, day).drop("biz_date").select(
        "paper_no", "store_no", "goods_id", "vendor_id", "contract_no", "qty", "amount", "net", "tax", "mode",
        "sale_price")


def post_rebates(spark: SparkSession, tables_dir: str, log_path: str, day=CLOSE_DAY) -> DataFrame:
    """Log the rebates that the close of the day posts; returns all rebates with the posted ones flagged.

    Kept as ``rebate_log.parquet`` in the table folder, the log keeps later closes from posting them again. Closing the
    day again replaces its part of the log.
    """
    t = Tables(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    log = spark.read.parquet(log_path) if t.exists(log_path) else t.get("rebate_log")
    due = C.due_rebates(C.not_posted_elsewhere(t.get("rebates"), log, day), day).join(t.goods.select("goods_id"), "goods_id", "left_semi")
    # The other days of the log are read for this, so the day's rows are fixed before it is written.
    C.publish(due.select("biz_date", "rebate_id").checkpoint(), log_path)
    return C.flagged_rebates(t.get("rebates"), spark.read.parquet(log_path))


LEDGER_REBATES_SQL = f"""
WITH r AS (SELECT rtrim(paper_no) AS paper_no, rtrim(store_no) AS store_no, goods_id, vendor_id,
                  rtrim(contract_no) AS contract_no, {q3('-sum(qty)')} AS qty, {m2('-sum(fee)')} AS amount
           FROM rebates WHERE (tag & 16) = 0 AND updated_at >= TIMESTAMPTZ '2026-12-05 00:00:00+00'
           GROUP BY ALL),
g AS (SELECT goods_id, min(sale_price) AS gp, CAST(1 + min(sale_tax_pct) * 0.01 AS DECIMAL(8,5)) AS tax
      FROM goods GROUP BY goods_id),
c AS (SELECT rtrim(contract_no) AS contract_no, min(mode) AS mode FROM contracts GROUP BY ALL),
sg AS (SELECT rtrim(store_no) AS store_no, goods_id, min(sale_price) AS sp FROM store_goods GROUP BY ALL)
SELECT r.*, {net('r.amount', 'g.tax')} AS net, g.tax, coalesce(c.mode, '1') AS mode, coalesce(sg.sp, g.gp) AS sale_price
FROM r JOIN g USING (goods_id) LEFT JOIN c ON c.contract_no = r.contract_no
LEFT JOIN sg ON sg.store_no = r.store_no AND sg.goods_id = r.goods_id
"""


def active_discounts(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """The promotion in force per store and goods on the day."""
    return C.active_discounts(Tables(spark, tables_dir).get("discounts"), day).drop("biz_date")


ACTIVE_DISCOUNTS_SQL = f"""
WITH x AS (SELECT rtrim(unnest(stores)) AS store_no, goods_id, rtrim(dis_type) AS dis_type,
                  rtrim(paper_no) || CASE WHEN rtrim(dis_type) = '3' THEN 'D' ELSE '' END AS paper_no,
                  begin_date, end_date, confirmed_date,
                  CASE WHEN rtrim(dis_type) = '2' THEN {div_round('amount', 2, 'qty', 3, 2)} ELSE price END AS price
           FROM discounts
           WHERE DATE '2026-12-15' BETWEEN begin_date AND end_date AND ((tag & 3) = 2 OR (
                 (tag & 1) = 1 AND CAST(timezone('UTC', updated_at) AS DATE) = DATE '2026-12-15')))
SELECT store_no, goods_id, max(paper_no) AS paper_no, min(dis_type) AS dis_type, min(begin_date) AS begin_date,
       max(end_date) AS end_date, confirmed_date, {m2('min(price)')} AS price
FROM (SELECT *, max(confirmed_date) OVER (PARTITION BY store_no, goods_id) AS latest FROM x WHERE store_no IS NOT NULL)
WHERE confirmed_date = latest GROUP BY store_no, goods_id, confirmed_date
"""


def ledger_enrich(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """The day's posting entries with category, contract mode, sale price and promotion type."""
    t = Tables(spark, tables_dir)
    disc = C.active_discounts(t.get("discounts"), day)
    return C.enrich(_day_entries(t, day), t.goods, t.contracts, t.get("day_prices"), disc)


def publish_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   day=CLOSE_DAY) -> DataFrame:
    """Persist the day's store ledger as its date partition, replacing any earlier run of the day.

    Written under ``out_dir`` when given, else in a folder for these tables
    under the session's shared checkpoint folder; returns the published
    partition as read back.
    """
    import hashlib

    from lotbook.session import ensure_checkpoint_dir
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    target = out_dir or f"{ensure_checkpoint_dir(spark).rstrip('/')}/lotbook-ledger-{tag}"
    ledger = store_daily_close(spark, tables_dir, day)
    C.publish(ledger, target)
    return spark.read.parquet(target).filter(F.col("biz_date") == F.lit(L.as_date(day)))
