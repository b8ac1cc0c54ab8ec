"""Daily ledger postings of stores and DCs, one job per report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import ledger as L
from lotbook.plans.sqltext import commission, m2, net, q3, sum0, val
from lotbook.sources.tables import Tables

CLOSE_DAY = dt.date(2026, 12, 15)
CLOSE_AS_OF = dt.datetime(2026, 12, 16, 3, 0)
_D = f"DATE '{CLOSE_DAY.isoformat()}'"


def _store_moves(t: Tables, day) -> DataFrame:
    return L.store_movements(t.movements, t.stores, day)


def _dc_moves(t: Tables, day) -> DataFrame:
    return L.dc_movements(t.movements, t.stores, day)


# Rows of the day at stores that are not DCs, codes trimmed.
_STORE_MOVES_SQL = f"""
m AS (
  SELECT movement_id, demand_id, kind, move_type, rtrim(store_no) AS store_no,
         rtrim(contract_no) AS contract_no, goods_id, lot_id, vendor_id, mode, tax, qty, amount,
         price, price2, prov_vendor_id, rtrim(prov_contract_no) AS prov_contract_no, prov_price,
         prov_price2, route, rtrim(bin_no) AS bin_no, rtrim(prov_bin_no) AS prov_bin_no
  FROM movements
  WHERE biz_date = {_D}
    AND rtrim(store_no) NOT IN (SELECT rtrim(store_no) FROM stores WHERE store_type = 3)
)"""

_DC_MOVES_SQL = _STORE_MOVES_SQL.replace(
    "NOT IN (SELECT rtrim(store_no) FROM stores WHERE store_type = 3)",
    "IN (SELECT rtrim(store_no) FROM stores WHERE store_type = 3 AND (tag & 1) = 0)")

_K = "store_no, contract_no, goods_id, vendor_id, tax"
_DK = _K + ", bin_no"
_MODE = "min(coalesce(mode, '1')) AS mode"


def _v(prefix: str, cond: str, x: str, price: str = "price", with_qty: bool = True) -> str:
    parts = []
    if with_qty:
        parts.append(f"{sum0(f'CASE WHEN {cond} THEN {x} END', 'q')} AS {prefix}_qty")
    parts.append(f"{sum0(f'CASE WHEN {cond} THEN {val(x, price)} END')} AS {prefix}_amount")
    parts.append(f"{sum0(f'CASE WHEN {cond} THEN {net(val(x, price))} END')} AS {prefix}_net")
    return ",\n  ".join(parts)


def scan_business_day(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """The day's movements labelled by site class: 'store' or live 'dc'."""
    return L.scan_business_day(Tables(spark, tables_dir).movements,
                               Tables(spark, tables_dir).stores, day).select(
        "movement_id", "site_class")


SCAN_BUSINESS_DAY_SQL = f"""
SELECT m.movement_id,
       CASE WHEN s.store_no IS NULL THEN 'store' ELSE 'dc' END AS site_class
FROM movements m
LEFT JOIN (SELECT DISTINCT rtrim(store_no) AS store_no, tag FROM stores WHERE store_type = 3) s
  ON rtrim(m.store_no) = s.store_no
WHERE m.biz_date = {_D} AND (s.store_no IS NULL OR (s.tag & 1) = 0)
"""


def ledger_sales(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Store sales and cost of sales of the day per ledger key, financial cost beside."""
    return L.ledger_sales(_store_moves(Tables(spark, tables_dir), day))


_SALE_M = "CASE WHEN qty = 0 AND mode = '6' THEN CAST(1 AS DECIMAL(14,3)) ELSE -qty END"
LEDGER_SALES_SQL = f"""
WITH {_STORE_MOVES_SQL}
SELECT {_K}, {_MODE},
  {sum0('-qty', 'q')} AS sale_qty,
  {sum0('-amount')} AS sale_amount,
  {sum0(net('-amount'))} AS sale_net,
  {sum0(val(_SALE_M))} AS cost_amount,
  {sum0(net(val(_SALE_M)))} AS cost_net,
  {sum0(val(_SALE_M, 'coalesce(price2, price)'))} AS fin_cost_amount,
  {sum0(net(val(_SALE_M, 'coalesce(price2, price)')))} AS fin_cost_net
FROM m WHERE move_type IN ('3', '10') AND kind < 2
GROUP BY {_K}
"""


def ledger_receipts(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Store purchases and DC deliveries of the day per ledger key, at real cost."""
    return L.ledger_receipts(_store_moves(Tables(spark, tables_dir), day))


LEDGER_RECEIPTS_SQL = f"""
WITH {_STORE_MOVES_SQL}
SELECT {_K}, {_MODE},
  {_v('purchase', "coalesce(route, '') <> '6'", 'qty')},
  {_v('delivery', "route = '6'", 'qty')}
FROM m WHERE move_type = '2' AND kind < 2
GROUP BY {_K}
"""


def ledger_returns(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Store returns to vendors and to the DC of the day per ledger key."""
    return L.ledger_returns(_store_moves(Tables(spark, tables_dir), day))


LEDGER_RETURNS_SQL = f"""
WITH {_STORE_MOVES_SQL}
SELECT {_K}, {_MODE},
  {_v('vendor_return', "move_type = '6'", '-qty')},
  {_v('dc_return', "move_type = '7'", '-qty')}
FROM m WHERE (move_type = '6' OR (move_type = '7' AND route = '2')) AND kind < 2
GROUP BY {_K}
"""


def ledger_transfers(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Store transfers in and out of the day per ledger key."""
    return L.ledger_transfers(_store_moves(Tables(spark, tables_dir), day))


LEDGER_TRANSFERS_SQL = f"""
WITH {_STORE_MOVES_SQL}
SELECT {_K}, {_MODE},
  {_v('in', "move_type = '4'", 'qty')},
  {_v('out', "move_type = '7'", '-qty')}
FROM m WHERE (move_type = '4' OR (move_type = '7' AND coalesce(route, '') <> '2')) AND kind < 2
GROUP BY {_K}
"""


def ledger_adjustments(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Store overages and losses of the day; true-ups reverse their provisional side."""
    return L.ledger_adjustments(_store_moves(Tables(spark, tables_dir), day))


LEDGER_ADJUSTMENTS_SQL = f"""
WITH {_STORE_MOVES_SQL},
a AS (
  SELECT store_no, contract_no, goods_id, vendor_id, tax, mode, qty, price
  FROM m WHERE move_type IN ('5', '8') AND (kind < 2 OR kind = 3)
  UNION ALL
  SELECT store_no, prov_contract_no, goods_id, prov_vendor_id, tax, mode, -qty, prov_price
  FROM m WHERE move_type IN ('5', '8') AND kind = 3
)
SELECT {_K}, {_MODE}, {_v('adj', 'TRUE', 'qty')}
FROM a GROUP BY {_K}
"""


def ledger_promo_margin(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Promotion margin rows of the day: loss and promotion commission per key."""
    return L.ledger_promo_margin(_store_moves(Tables(spark, tables_dir), day))


_PA = val("-qty")
LEDGER_PROMO_MARGIN_SQL = f"""
WITH {_STORE_MOVES_SQL}
SELECT {_K}, {_MODE},
  {sum0(f'CASE WHEN qty = -1 THEN {_PA} END')} AS loss_amount,
  {sum0(f'CASE WHEN qty = -1 THEN {net(_PA)} END')} AS loss_net,
  {sum0(f'CASE WHEN qty IN (-1, 1) THEN {_PA} END')} AS promo_amount,
  {sum0(f'CASE WHEN qty IN (-1, 1) THEN {net(_PA)} END')} AS promo_net
FROM m
WHERE move_type = '3' AND kind = 3 AND demand_id = 0 AND lot_id = 0 AND amount = 0 AND prov_price = 0
GROUP BY {_K}
"""


def ledger_sales_true_up(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Sales true-ups of the day: provisional cost reversed, real cost posted."""
    return L.ledger_sales_true_up(_store_moves(Tables(spark, tables_dir), day))


_PROMO = "coalesce(demand_id = 0 AND lot_id = 0 AND amount = 0 AND prov_price = 0, FALSE)"
_SAME_AGENCY = "coalesce(mode = '6' AND contract_no = prov_contract_no AND demand_id <> -1, FALSE)"
_FIN = "coalesce(price2, price)"
LEDGER_SALES_TRUE_UP_SQL = f"""
WITH {_STORE_MOVES_SQL},
t AS (SELECT * FROM m WHERE move_type = '3' AND kind = 3 AND NOT {_PROMO} AND NOT {_SAME_AGENCY}),
legs AS (
  SELECT store_no, contract_no, goods_id, vendor_id, tax, mode, qty, amount, price, price2 FROM t
  UNION ALL
  SELECT store_no, prov_contract_no, goods_id, prov_vendor_id, tax, mode, -qty, -amount, prov_price, prov_price2
  FROM t),
g AS (
  SELECT {_K}, {_MODE},
    {sum0('-qty', 'q')} AS sale_qty,
    {sum0('-amount')} AS sale_amount,
    {sum0(net('-amount'))} AS sale_net,
    {sum0(val('-qty'))} AS cost_amount,
    {sum0(net(val('-qty')))} AS cost_net,
    {sum0(val('-qty', _FIN))} AS fin_cost_amount,
    {sum0(net(val('-qty', _FIN)))} AS fin_cost_net
  FROM legs GROUP BY {_K}),
w AS (
  SELECT *, sum(sale_amount) OVER p = 0 AND sum(cost_amount) OVER p = 0 AND sum(fin_cost_amount) OVER p = 0 AS nets_zero
  FROM g WINDOW p AS (PARTITION BY store_no, contract_no, goods_id, tax))
SELECT {_K}, mode, sale_qty, sale_amount, sale_net, cost_amount, cost_net, fin_cost_amount, fin_cost_net
FROM w WHERE NOT nets_zero
"""


def delivery_reclassify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store receipts reversing a DC delivery take the delivery route."""
    t = Tables(spark, tables_dir)
    return L.delivery_reclassify(t.movements, t.demand).select("movement_id", "route")


DELIVERY_RECLASSIFY_SQL = """
SELECT m.movement_id,
       CASE WHEN d.move_type = '12' AND d.lot_id = 1 THEN '6' ELSE m.route END AS route
FROM movements m LEFT JOIN demand d ON m.demand_id = d.demand_id
WHERE m.move_type = '2'
"""


def concession_repair(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Concession cost lines of the day lacking a ratio, re-costed at nominal commission."""
    t = Tables(spark, tables_dir)
    return L.concession_repair(t.cost_lines, t.receipts, t.vendor_terms, day)


CONCESSION_REPAIR_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, rtrim(store_no) AS store_no FROM receipts),
vt AS (SELECT DISTINCT rtrim(store_no) AS store_no, goods_id, vendor_id, nominal_pct FROM vendor_terms)
SELECT c.receipt_id, c.item, c.sort, vt.nominal_pct AS ratio,
       {m2(commission('c.amount', 'vt.nominal_pct'))} AS cost
FROM cost_lines c LEFT JOIN r ON c.receipt_id = r.receipt_id
LEFT JOIN vt ON vt.store_no = r.store_no AND vt.goods_id = c.goods_id AND vt.vendor_id = c.vendor_id
WHERE c.biz_date = {_D} AND c.mode IN ('2', '3') AND c.ratio IS NULL
"""


def lot_tax_sync(spark: SparkSession, tables_dir: str, day=CLOSE_DAY, as_of=CLOSE_AS_OF) -> DataFrame:
    """Lots with the supplier's current tax factor, when the close runs in time."""
    t = Tables(spark, tables_dir)
    return L.lot_tax_sync(t.lots, t.vendor_terms, day, as_of).select("lot_id", "tax")


LOT_TAX_SYNC_SQL = """
SELECT l.lot_id, CAST(coalesce(vt.tax, l.tax) AS DECIMAL(8,5)) AS tax
FROM lots l LEFT JOIN (SELECT DISTINCT rtrim(store_no) AS store_no, goods_id, vendor_id, tax
                       FROM vendor_terms) vt
  ON vt.store_no = rtrim(l.store_no) AND vt.goods_id = l.goods_id AND vt.vendor_id = l.vendor_id
"""


def stock_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock in store lots per ledger key at lot cost, for closing by valuation."""
    t = Tables(spark, tables_dir)
    return L.stock_valuation(t.lots, t.stores, t.vendor_terms).select(
        *L.STORE_KEY, "qty", "amount", "net")


STOCK_VALUATION_SQL = f"""
WITH l AS (
  SELECT rtrim(l.store_no) AS store_no,
         CASE WHEN l.contract_no IS NULL OR rtrim(l.contract_no) = '' THEN vt.contract_no
              ELSE rtrim(l.contract_no) END AS contract_no,
         l.goods_id, l.vendor_id, l.tax, l.available + l.locked - l.pending AS bal, l.price
  FROM lots l
  LEFT JOIN (SELECT DISTINCT rtrim(store_no) AS store_no, goods_id, vendor_id,
                    rtrim(contract_no) AS contract_no FROM vendor_terms) vt
    ON vt.store_no = rtrim(l.store_no) AND vt.goods_id = l.goods_id AND vt.vendor_id = l.vendor_id
  WHERE rtrim(l.store_no) NOT IN (SELECT rtrim(store_no) FROM stores WHERE store_type = 3)
    AND l.available + l.locked - l.pending <> 0
), s AS (
  SELECT {_K}, {q3('sum(bal)')} AS qty, {m2(f"sum({val('bal')})")} AS amount FROM l GROUP BY {_K}
)
SELECT {_K}, qty, amount, {m2(net('amount'))} AS net FROM s
"""


def receipt_counts(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Distinct receipts per store and goods among the day's completed sales."""
    t = Tables(spark, tables_dir)
    return L.receipt_counts(t.receipts, t.receipt_lines, day)


RECEIPT_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, rtrim(store_no) AS store_no, pos_no, serial FROM receipts
           WHERE processed_date = {_D} AND trade_type = 0 AND trade_status = 2),
l AS (SELECT DISTINCT receipt_id, item, goods_id FROM receipt_lines)
SELECT r.store_no, l.goods_id, count(DISTINCT (r.pos_no, r.serial)) AS receipt_count
FROM l JOIN r ON l.receipt_id = r.receipt_id GROUP BY r.store_no, l.goods_id
"""


def ledger_group_sales(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Group-purchase sales of the day per key and sale price, till and back office apart."""
    t = Tables(spark, tables_dir)
    return L.ledger_group_sales(t.cost_lines, t.receipts, day)


def _gs(prefix: str, cond: str) -> str:
    return (f"{sum0(f'CASE WHEN {cond} THEN qty END', 'q')} AS {prefix}_qty, "
            f"{sum0(f'CASE WHEN {cond} THEN amount END')} AS {prefix}_amount, "
            f"{sum0(f'CASE WHEN {cond} THEN {net('amount')} END')} AS {prefix}_net")


LEDGER_GROUP_SALES_SQL = f"""
WITH r AS (SELECT DISTINCT receipt_id, rtrim(store_no) AS store_no, rtrim(pos_no) AS pos_no
           FROM receipts WHERE trade_type = 0 AND trade_status = 2 AND (tag & 2) <> 0),
c AS (SELECT r.store_no, rtrim(c.contract_no) AS contract_no, c.goods_id, c.vendor_id, c.tax,
             c.sale_price, c.qty, c.amount, r.pos_no
      FROM cost_lines c JOIN r ON c.receipt_id = r.receipt_id
      WHERE c.biz_date = {_D} AND NOT (c.sort = 0 AND c.mode = '5'))
SELECT {_K}, sale_price, {_gs('pos', "pos_no <> '999'")}, {_gs('back', "pos_no = '999'")}
FROM c GROUP BY {_K}, sale_price
"""


# ---------------------------------------------------------------- DC reports

def dc_sales(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """DC sales and their cost of the day per ledger key and bin."""
    return L.dc_sales(_dc_moves(Tables(spark, tables_dir), day))


_S = "CASE WHEN move_type = '3' THEN -1 ELSE 1 END"
DC_SALES_SQL = f"""
WITH {_DC_MOVES_SQL}
SELECT {_DK}, {_MODE},
  {sum0(f'{_S} * qty', 'q')} AS sale_qty,
  {sum0(f'{_S} * amount')} AS sale_amount,
  {sum0(net(f'{_S} * amount'))} AS sale_net,
  {sum0(f'{_S} * qty', 'q')} AS cost_qty,
  {sum0(val(f'{_S} * qty'))} AS cost_amount,
  {sum0(net(val(f'{_S} * qty')))} AS cost_net
FROM m WHERE move_type IN ('3', '14') AND kind < 2
GROUP BY {_DK}
"""


def dc_receipts_shipments(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """DC receipts and shipments of the day per ledger key and bin."""
    return L.dc_receipts_shipments(_dc_moves(Tables(spark, tables_dir), day))


DC_RECEIPTS_SHIPMENTS_SQL = f"""
WITH {_DC_MOVES_SQL}
SELECT {_DK}, {_MODE},
  {_v('receipt', "move_type IN ('1', '2', '12')", 'qty')},
  {_v('ship', "move_type IN ('24', '13')", "CASE WHEN move_type = '24' THEN abs(qty) ELSE -qty END")}
FROM m WHERE (move_type IN ('1', '2', '12', '13') AND kind < 2) OR move_type = '24'
GROUP BY {_DK}
"""


def dc_bin_moves(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """DC bin-to-bin moves of the day per ledger key and bin."""
    return L.dc_bin_moves(_dc_moves(Tables(spark, tables_dir), day))


DC_BIN_MOVES_SQL = f"""
WITH {_DC_MOVES_SQL}
SELECT {_DK}, {_MODE}, {_v('move', 'TRUE', 'qty')}
FROM m WHERE move_type IN ('21', '23')
GROUP BY {_DK}
"""


def dc_cost_recovery(spark: SparkSession, tables_dir: str, day=CLOSE_DAY) -> DataFrame:
    """Unit cost of the day's DC sales, recovered from their lot or its movements."""
    t = Tables(spark, tables_dir)
    return L.dc_cost_recovery(t.movements, t.lots, t.stores, day)


DC_COST_RECOVERY_SQL = f"""
WITH {_DC_MOVES_SQL},
s AS (SELECT movement_id, lot_id, price FROM m WHERE move_type = '14' AND amount <> 0),
lp AS (SELECT lot_id, any_value(price) AS price FROM lots WHERE price IS NOT NULL GROUP BY lot_id),
td AS (
  SELECT s.movement_id, arg_max(o.price, (coalesce(o.created_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), o.movement_id)) AS price
  FROM s JOIN movements o ON o.lot_id = s.lot_id AND o.movement_id <> s.movement_id
  WHERE o.biz_date = {_D} AND o.move_type IN ('1', '2', '13', '4', '5')
  GROUP BY s.movement_id
),
h AS (
  SELECT o.lot_id, arg_max(o.price, (coalesce(o.created_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), o.movement_id)) AS price
  FROM movements o WHERE o.lot_id IN (SELECT lot_id FROM s)
    AND o.biz_date >= {_D} - INTERVAL 3 MONTH AND o.biz_date < {_D}
    AND o.move_type IN ('1', '2', '13', '7', '5')
  GROUP BY o.lot_id
)
SELECT s.movement_id, coalesce(lp.price, td.price, h.price, s.price) AS price
FROM s LEFT JOIN lp ON lp.lot_id = s.lot_id LEFT JOIN td ON td.movement_id = s.movement_id
LEFT JOIN h ON h.lot_id = s.lot_id
"""
