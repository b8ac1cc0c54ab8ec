"""Costing runs over the open demand queue: sales, returns, and the reports of each step.

A run computes every output from the same costed slices, which are
checkpointed once (in the cluster's shared checkpoint folder) so each output
reads them instead of recomputing the allocation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.operators import costing as C
from lotbook.session import ensure_checkpoint_dir
from lotbook.sources.tables import Tables

RUN_DAY = dt.date(2026, 12, 31)
RUN_AS_OF = dt.datetime(2026, 12, 31, 23, 0)


def _defaults(t: Tables, with_demand: bool = True) -> DataFrame:
    """Default costs of carried goods, and of the goods the demand queue asks for when ``with_demand``."""
    last = t.get("last_costs") if t.has("last_costs") else None
    keys = t.demand.select("store_no", "goods_id") if with_demand else None
    return C.default_cost(t.store_goods, t.vendor_terms, t.contracts, t.goods, last, keys)


def sale_run(t: Tables, day=RUN_DAY, as_of=RUN_AS_OF, lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every output of one sale costing run, as frames.

    ``lines`` gives each POS demand's receipt line (see
    :func:`lotbook.operators.costing.demand_lines`, which decodes paper numbers
    and is used when it is not given).
    """
    ensure_checkpoint_dir(t.spark)
    defaults = _defaults(t)
    if lines is None:
        lines = C.demand_lines(t.demand, t.receipts, t.receipt_lines)
    costed = C.cost_sales(t.demand, t.lots, t.vendor_terms, t.contracts, defaults, t.goods, t.stores,
                          lines.select("demand_id", "discount")).checkpoint()
    placed = C.provisional_lots(costed, t.lots)
    slices = C.sale_slices(costed, placed).checkpoint()
    opened = C.new_lots(slices.filter(F.col("provisional")), day)
    deltas = C.lot_deltas(slices)
    lots_after = C.lot_balances(t.lots, deltas, opened)
    return {
        "slices": slices,
        "provisional": placed,
        "blocked": costed.filter(F.col("blocked")).select("demand_id", "seq", "store_no", "goods_id", "qty"),
        "movements": C.movement_journal(slices, t.movements, day, as_of),
        "cost_lines": C.sale_cost_lines(slices, lines, t.cost_lines, day),
        "lot_deltas": deltas,
        "new_lots": opened,
        "lots": lots_after,
        "lot_log": C.lot_audit_log(slices, t.get("lot_log"), day),
        "stock_accounts": C.stock_account_refresh(lots_after, slices, t.stock_accounts if t.has("stock_accounts") else None),
        # What could not be costed stays open (signed as stock) and is listed under "blocked".
        "closed_demand": costed.groupBy("demand_id").agg(*[
            F.sum(F.when(F.col("blocked"), -F.col(c)).otherwise(0)).cast(kind).alias(f"open_{c}")
            for c, kind in (("qty", "decimal(14,3)"), ("amount", "decimal(14,2)"))]),
    }


def return_run(t: Tables, day=RUN_DAY, as_of=RUN_AS_OF, lines: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every output of one return costing run, as frames."""
    ensure_checkpoint_dir(t.spark)
    if lines is None:
        lines = C.demand_lines(t.demand, t.receipts, t.receipt_lines)
    slices = C.cost_returns(t.demand, t.lots, _defaults(t)).checkpoint()
    slices = slices.drop("discount").join(lines.select("demand_id", "discount"), "demand_id", "left")
    opened = C.return_lots(slices, day)
    deltas = C.lot_deltas(slices, direction=1)
    lots_after = C.lot_balances(t.lots, deltas, opened)
    return {
        "slices": slices,
        "movements": C.movement_journal(slices, t.movements, day, as_of, move_type="10", sign=1),
        # Returns carry no second cost.
        "cost_lines": C.sale_cost_lines(slices, lines, t.cost_lines, day, sign=-1).withColumn(
            "cost2", F.lit(None).cast("decimal(14,2)")),
        "new_lots": opened,
        "lots": lots_after,
        "lot_log": C.lot_audit_log(slices, t.get("lot_log"), day, move_type="10", direction=1),
    }


def write_run(run: dict[str, DataFrame], out_dir: str, run_id: str) -> None:
    """Write a run's outputs under ``out_dir/<name>/run_id=<id>``, then its marker last.

    Readers take a run only once its marker exists, so a run that died half
    way is never read; a rerun of the same id replaces its partitions.
    """
    root = out_dir.rstrip("/")
    for name, df in run.items():
        (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{root}/{name}"))
    t = run["movements"].sparkSession.createDataFrame([(run_id, len(run))], "run_id string, outputs int")
    t.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(
        f"{root}/_published")


# ---------------------------------------------------------------- registered reports

def default_buy_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fallback cost, vendor, contract, mode and tax of every carried store and goods."""
    return _defaults(Tables(spark, tables_dir), with_demand=False).select(*C.DEFAULT_COLUMNS)


def provisional_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmet sale demand placed on a matching negative sale lot or a newly opened provisional lot."""
    run = sale_run(Tables(spark, tables_dir))
    return run["slices"].filter(F.col("provisional")).select(
        "demand_id", "seq", "store_no", "goods_id", "lot_id", "kind", "qty", "vendor_id", "contract_no", "mode",
        "tax", "price")


def movement_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements a sale costing run writes, one per costed slice."""
    return sale_run(Tables(spark, tables_dir))["movements"]


def sale_cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale cost lines a costing run writes, numbered after the existing ones."""
    return sale_run(Tables(spark, tables_dir))["cost_lines"].select(*C.COST_LINE_COLUMNS)


def lot_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lot balances after a sale costing run (changed and opened lots)."""
    run = sale_run(Tables(spark, tables_dir))
    touched = run["lot_deltas"].select("lot_id").distinct()
    return run["lots"].join(touched, "lot_id", "left_semi")


def lot_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of the lot changes of a sale costing run."""
    return sale_run(Tables(spark, tables_dir))["lot_log"].select(*C.LOG_COLUMNS)


def stock_account_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock quantity, value and average cost of the goods a costing run sold."""
    return sale_run(Tables(spark, tables_dir))["stock_accounts"]


def sale_costing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movements of a sale costing run; :func:`run_sale_costing` writes all of its outputs."""
    return sale_run(Tables(spark, tables_dir))["movements"]


def run_sale_costing(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, day=RUN_DAY,
                     as_of=RUN_AS_OF) -> dict[str, DataFrame]:
    run = sale_run(Tables(spark, tables_dir), day, as_of)
    write_run(run, out_dir, run_id)
    return run


def return_new_lot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lots opened at the default cost where no existing lot can take a return."""
    run = return_run(Tables(spark, tables_dir))
    return run["lots"].join(run["new_lots"].select("lot_id"), "lot_id", "left_semi").select(*run["lots"].columns)


def return_costing_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movements of a return costing run."""
    return return_run(Tables(spark, tables_dir))["movements"]


def zero_qty_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales with an amount but no quantity, at default terms."""
    t = Tables(spark, tables_dir)
    return C.zero_qty_sales(t.demand, _defaults(t))


def true_up_run(t: Tables, day=RUN_DAY, as_of=RUN_AS_OF) -> dict[str, DataFrame]:
    """Every output of re-costing provisional oversell lots from real stock."""
    ensure_checkpoint_dir(t.spark)
    slices = C.provisional_true_up(t.demand, t.lots, t.vendor_terms, t.contracts).checkpoint()
    deltas = C.true_up_deltas(slices)
    return {"slices": slices, "movements": C.true_up_movements(slices, t.movements, day, as_of),
            "lot_deltas": deltas, "lots": C.lot_balances(t.lots, deltas, t.lots.limit(0))}


def provisional_true_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind-3 movements re-costing provisional lots from real lots, both prices kept."""
    return true_up_run(Tables(spark, tables_dir))["movements"]


def bom_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lots of assembled goods made from their components for demand beyond stock."""
    t = Tables(spark, tables_dir)
    req = C.assembly_requests(t.demand, t.lots, t.goods_parts)
    parts = t.goods_parts.filter("part_kind = 'assembly' AND tag = 0").select("goods_id", "part_id")
    keys = req.join(parts, "goods_id").select("store_no", F.col("part_id").alias("goods_id"))
    defaults = C.default_cost(t.store_goods, t.vendor_terms, t.contracts, t.goods,
                              t.get("last_costs") if t.has("last_costs") else None, keys)
    return C.bom_assemble(req, t.goods_parts, t.lots, defaults, RUN_DAY)[1]


def bundle_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle marker lines with the summed cost of their components."""
    return C.bundle_cost_rollup(Tables(spark, tables_dir).cost_lines)


BUNDLE_COST_ROLLUP_SQL = """
WITH m AS (SELECT DISTINCT receipt_id, item, sort FROM cost_lines WHERE sort = 0 AND mode = '5'),
p AS (SELECT receipt_id, item, CAST(sum(cost) AS DECIMAL(14,2)) AS cost,
             CAST(sum(coalesce(cost2, cost)) AS DECIMAL(14,2)) AS cost2, count(*) AS n
      FROM cost_lines WHERE NOT (sort = 0 AND mode = '5') GROUP BY receipt_id, item)
SELECT m.receipt_id, m.item, m.sort, coalesce(p.cost, CAST(0 AS DECIMAL(14,2))) AS cost,
       coalesce(p.cost2, CAST(0 AS DECIMAL(14,2))) AS cost2, coalesce(p.n, 0) AS component_lines
FROM m LEFT JOIN p ON p.receipt_id = m.receipt_id AND p.item = m.item
"""

_TERMS = ("CAST({p} AS DECIMAL(14,4)) AS price, CAST({t} AS DECIMAL(8,5)) AS tax, CAST({v} AS BIGINT) AS vendor_id, "
          "{c} AS contract_no, {m} AS mode, {tier} AS tier")
DEFAULT_BUY_PRICE_SQL = f"""
WITH sg AS (SELECT DISTINCT ON (rtrim(store_no), goods_id) rtrim(store_no) AS store_no, goods_id, main_vendor_id,
                   sale_price AS sp, sale_tax AS st, avg_stock_price, last_buy_price, last_vendor_id
            FROM store_goods),
vt AS (SELECT DISTINCT ON (rtrim(store_no), goods_id, vendor_id) rtrim(store_no) AS store_no, goods_id, vendor_id,
              rtrim(contract_no) AS contract_no, mode, buy_price, tax, real_pct, updated_at FROM vendor_terms),
cf AS (SELECT vendor_id, arg_min(rtrim(contract_no), rtrim(contract_no)) AS c, arg_min(mode, rtrim(contract_no)) AS m,
              arg_min(buy_tax_pct, rtrim(contract_no)) AS pct
       FROM contracts WHERE (tag & 3) = 2 GROUP BY vendor_id),
t2 AS (SELECT sg.store_no, sg.goods_id, {_TERMS.format(p='sg.last_buy_price', t='coalesce(vt.tax, 1 + coalesce(cf.pct, 0) * 0.01)',
              v='sg.last_vendor_id', c='coalesce(vt.contract_no, cf.c)', m="coalesce(vt.mode, cf.m, '1')", tier=2)}
       FROM sg LEFT JOIN vt ON vt.store_no = sg.store_no AND vt.goods_id = sg.goods_id AND vt.vendor_id = sg.last_vendor_id
       LEFT JOIN cf ON cf.vendor_id = sg.last_vendor_id
       WHERE sg.last_buy_price > 0 AND sg.last_vendor_id IS NOT NULL AND (vt.contract_no IS NOT NULL OR cf.c IS NOT NULL)),
t3 AS (SELECT sg.store_no, sg.goods_id, {_TERMS.format(p="CASE WHEN vt.mode = '6' THEN vt.real_pct * 0.01 ELSE vt.buy_price END",
              t='vt.tax', v='vt.vendor_id', c='vt.contract_no', m='vt.mode', tier=3)}
       FROM sg JOIN vt ON vt.store_no = sg.store_no AND vt.goods_id = sg.goods_id AND vt.vendor_id = sg.main_vendor_id),
t4 AS (SELECT store_no, goods_id, {_TERMS.format(p="CASE WHEN mode = '6' THEN real_pct * 0.01 ELSE buy_price END",
              t='tax', v='vendor_id', c='contract_no', m='mode', tier=4)}
       FROM (SELECT *, row_number() OVER (PARTITION BY store_no, goods_id ORDER BY coalesce(mode, '~'),
                    coalesce(updated_at, TIMESTAMPTZ '1970-01-02 00:00:00+00') DESC, vendor_id) AS rn FROM vt)
       WHERE rn = 1),
t5 AS (SELECT store_no, goods_id, {_TERMS.format(p='avg_stock_price', t='coalesce(st, 1)', v='999999', c="'999901'", m="'1'", tier=5)}
       FROM sg WHERE avg_stock_price > 0),
t6 AS (SELECT store_no, goods_id, {_TERMS.format(p='sp', t='1', v='999999', c="'999901'", m="'1'", tier=6)}
       FROM sg WHERE sp > 0),
t7 AS (SELECT sg.store_no, sg.goods_id, {_TERMS.format(p='coalesce(g.sale_price, 0)',
              t='CASE WHEN g.sale_price IS NOT NULL THEN 1 + coalesce(g.sale_tax_pct, 0) * 0.01 ELSE 1 END',
              v='999999', c="'999901'", m="'1'", tier=7)}
       FROM sg LEFT JOIN goods g ON g.goods_id = sg.goods_id),
t1 AS (SELECT DISTINCT ON (rtrim(store_no), goods_id) rtrim(store_no) AS store_no, goods_id,
              {_TERMS.format(p='last_cost', t='last_tax', v='last_vendor_id', c='rtrim(last_contract_no)', m='last_mode', tier=1)}
       FROM stock_accounts WHERE last_cost IS NOT NULL),
hits AS (SELECT t1.* FROM t1 SEMI JOIN sg ON sg.store_no = t1.store_no AND sg.goods_id = t1.goods_id UNION ALL
         SELECT * FROM t2 UNION ALL SELECT * FROM t3 UNION ALL SELECT * FROM t4 UNION ALL SELECT * FROM t5
         UNION ALL SELECT * FROM t6 UNION ALL SELECT * FROM t7)
SELECT store_no, goods_id, price, tax, vendor_id, contract_no, mode, tier
FROM (SELECT *, row_number() OVER (PARTITION BY store_no, goods_id ORDER BY tier) AS rn FROM hits) WHERE rn = 1
"""
