"""Reports on sales and stock over the whole journal: baskets, promotions, turnover, recalls, late bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import sales as S
from lotbook.plans.sqltext import div_round, m2, q3, val
from lotbook.sources.tables import Tables

FIRST_DAY, LAST_DAY = dt.date(2026, 9, 1), dt.date(2026, 12, 31)

_STOCK = "kind < 2 AND move_type IN ('2', '3', '4', '5', '6', '7', '8', '10')"
_NO_DC = "rtrim(store_no) NOT IN (SELECT rtrim(store_no) FROM stores WHERE store_type = 3)"


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods bought together on one receipt."""
    t = Tables(spark, tables_dir)
    return S.basket_pairs(t.receipts, t.receipt_lines)


BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT receipt_id, goods_id FROM receipt_lines SEMI JOIN
           (SELECT receipt_id FROM receipts WHERE trade_type = 0 AND trade_status = 2) USING (receipt_id) WHERE qty > 0),
c AS (SELECT goods_id, count(*) AS n FROM b GROUP BY goods_id),
p AS (SELECT x.goods_id AS goods_a, y.goods_id AS goods_b, count(*) AS baskets
      FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.goods_id < y.goods_id GROUP BY ALL)
SELECT goods_a, goods_b, baskets, baskets / a.n AS confidence_ab, baskets / z.n AS confidence_ba,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT receipt_id) FROM b) / (CAST(a.n AS DOUBLE) * z.n) AS lift
FROM p JOIN c a ON a.goods_id = goods_a JOIN c z ON z.goods_id = goods_b
"""


def stock_turnover(spark: SparkSession, tables_dir: str, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Days of stock per store and goods, flagged where stock is short or slow."""
    t = Tables(spark, tables_dir)
    return S.stock_turnover(t.movements, t.lots, t.stores, first, last)


STOCK_TURNOVER_SQL = f"""
WITH m AS (SELECT rtrim(store_no) AS store_no, goods_id, biz_date, move_type, qty FROM movements WHERE {_STOCK} AND {_NO_DC}),
l AS (SELECT rtrim(store_no) AS store_no, goods_id, sum(available + locked - pending) AS held FROM lots WHERE {_NO_DC} GROUP BY ALL),
k AS (SELECT store_no, goods_id FROM m UNION SELECT store_no, goods_id FROM l),
days AS (SELECT CAST(unnest(generate_series(DATE '2026-09-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
later AS (SELECT d, store_no, goods_id, sum(qty) AS qty FROM days JOIN m ON biz_date > d GROUP BY ALL),
closing AS (SELECT k.store_no, k.goods_id, d, coalesce(held, 0) - coalesce(later.qty, 0) AS closing
            FROM k CROSS JOIN days LEFT JOIN l USING (store_no, goods_id) LEFT JOIN later USING (store_no, goods_id, d)),
s AS (SELECT store_no, goods_id, sum(-qty) AS sold FROM m WHERE move_type IN ('3', '10')
      AND biz_date BETWEEN DATE '2026-09-01' AND DATE '2026-12-31' GROUP BY ALL),
x AS (SELECT store_no, goods_id, {q3("sum(closing) FILTER (WHERE d = DATE '2026-12-31')")} AS closing_qty,
             {q3('coalesce(any_value(sold), 0)')} AS sold_qty, sum(closing) AS closings
      FROM closing LEFT JOIN s USING (store_no, goods_id) GROUP BY ALL),
y AS (SELECT *, CASE WHEN sold_qty > 0 THEN {div_round('closings', 3, 'sold_qty', 3, 1)} END AS stock_days FROM x)
SELECT store_no, goods_id, closing_qty, sold_qty, stock_days,
       CASE WHEN sold_qty > 0 AND (closing_qty <= 0 OR stock_days < 7) THEN 'short'
            WHEN closing_qty > 0 AND (stock_days IS NULL OR stock_days > 90) THEN 'slow' ELSE 'ok' END AS flag
FROM y
"""


def lot_recall_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who got the goods of every lot, for product recalls."""
    t = Tables(spark, tables_dir)
    return S.lot_recall_trace(t.movements, t.demand, t.receipts)


LOT_RECALL_TRACE_SQL = f"""
WITH d AS (SELECT demand_id, rtrim(store_no) AS store_no, trade_date, rtrim(paper_no) AS p FROM demand
           WHERE regexp_full_match(rtrim(paper_no), '[0-9]{{10}}')),
r AS (SELECT rtrim(store_no) AS store_no, trade_date, rtrim(pos_no) AS pos_no, serial, min(receipt_id) AS receipt_id
      FROM receipts GROUP BY ALL),
c AS (SELECT DISTINCT receipt_id, nullif(rtrim(card_no), '') AS card_no FROM receipts),
x AS (SELECT demand_id, r.receipt_id, CAST(p[8:10] AS INTEGER) AS item, d.store_no, d.trade_date, c.card_no
      FROM d JOIN r ON r.store_no = d.store_no AND r.trade_date = d.trade_date AND r.pos_no = p[1:3]
                   AND r.serial = CAST(p[4:7] AS INTEGER) JOIN c ON c.receipt_id = r.receipt_id)
SELECT lot_id, receipt_id, item, x.store_no, x.trade_date, card_no, {q3('-sum(qty)')} AS qty
FROM movements LEFT JOIN x USING (demand_id)
WHERE move_type IN ('3', '10') AND kind < 2 AND lot_id <> 0 GROUP BY ALL
"""


def promotion_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales under each promotion against an equally long span before it."""
    t = Tables(spark, tables_dir)
    return S.promotion_result(t.get("discounts"), t.receipts, t.receipt_lines)


PROMOTION_RESULT_SQL = f"""
WITH o AS (SELECT DISTINCT rtrim(paper_no) AS paper_no, begin_date, end_date, goods_id, rtrim(unnest(stores)) AS store_no
           FROM discounts WHERE (tag & 3) = 2),
p AS (SELECT DISTINCT rtrim(paper_no) AS paper_no, begin_date, end_date FROM discounts WHERE (tag & 3) = 2),
s AS (SELECT r.receipt_id, r.store_no, r.trade_date, l.goods_id, l.qty, l.amount
      FROM (SELECT DISTINCT receipt_id, item, goods_id, qty, amount FROM receipt_lines) l
      JOIN (SELECT DISTINCT receipt_id, rtrim(store_no) AS store_no, trade_date FROM receipts
            WHERE trade_type IN (0, 2) AND trade_status = 2) r USING (receipt_id)),
x AS (SELECT o.*, s.receipt_id, s.qty, s.amount, s.trade_date >= o.begin_date AS during
      FROM o JOIN s ON s.store_no = o.store_no AND s.goods_id = o.goods_id AND s.trade_date <= o.end_date
       AND s.trade_date >= o.begin_date - CAST(o.end_date - o.begin_date + 1 AS INTEGER)),
t AS (SELECT paper_no, begin_date, end_date, {q3('coalesce(sum(qty) FILTER (WHERE during), 0)')} AS during_qty,
             {m2('coalesce(sum(amount) FILTER (WHERE during), 0)')} AS during_amount,
             count(DISTINCT receipt_id) FILTER (WHERE during) AS during_receipts,
             {q3('coalesce(sum(qty) FILTER (WHERE NOT during), 0)')} AS before_qty,
             {m2('coalesce(sum(amount) FILTER (WHERE NOT during), 0)')} AS before_amount
      FROM p LEFT JOIN x USING (paper_no, begin_date, end_date) GROUP BY ALL)
SELECT *, CASE WHEN before_amount > 0 THEN CAST(during_amount AS DOUBLE) / CAST(before_amount AS DOUBLE) - 1 END AS uplift FROM t
"""


def ledger_restate(spark: SparkSession, tables_dir: str, last=LAST_DAY) -> DataFrame:
    """What movements booked on closed days change in those days' closings and in all later ones."""
    t = Tables(spark, tables_dir)
    return S.late_movement_restatement(t.movements, t.stores, last)


LEDGER_RESTATE_SQL = f"""
WITH m AS (SELECT biz_date, rtrim(store_no) AS store_no, goods_id, sum(qty) AS q, sum({val('qty')}) AS v
           FROM movements WHERE {_STOCK} AND {_NO_DC} AND biz_date <= DATE '2026-12-31'
            AND timezone('UTC', created_at) >= CAST(biz_date AS TIMESTAMP) + INTERVAL 30 HOUR GROUP BY ALL),
k AS (SELECT store_no, goods_id, min(biz_date) AS since FROM m GROUP BY ALL),
d AS (SELECT store_no, goods_id, CAST(unnest(generate_series(since, DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS biz_date FROM k),
x AS (SELECT biz_date, store_no, goods_id, {q3('coalesce(q, 0)')} AS day_qty, {m2('coalesce(v, 0)')} AS day_value,
             {q3('sum(coalesce(q, 0)) OVER w')} AS closing_qty, {m2('sum(coalesce(v, 0)) OVER w')} AS closing_value
      FROM d LEFT JOIN m USING (biz_date, store_no, goods_id) WINDOW w AS (PARTITION BY store_no, goods_id ORDER BY biz_date))
SELECT * FROM x WHERE day_qty <> 0 OR day_value <> 0 OR closing_qty <> 0 OR closing_value <> 0
"""
