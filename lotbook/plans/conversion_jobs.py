"""Goods conversion jobs: usable split recipes, recipe families, child shortfalls, bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import conversion as C
from lotbook.plans.sqltext import div_round
from lotbook.sources.tables import Tables


def split_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split recipes usable in each store."""
    t = Tables(spark, tables_dir)
    return C.split_eligible(t.goods_parts, t.goods, t.store_goods, t.vendor_terms)


SPLIT_ELIGIBLE_SQL = """
WITH r AS (SELECT DISTINCT goods_id, part_id AS parent_id, ratio FROM goods_parts
           WHERE part_kind = 'split' AND tag = 0),
ok AS (SELECT r.* FROM r
       JOIN goods c ON c.goods_id = r.goods_id AND (c.tag & 2048) <> 0 AND (c.tag & 1) = 0
       JOIN goods p ON p.goods_id = r.parent_id AND (p.tag & 512) <> 0 AND (p.tag & 1) = 0),
carried AS (SELECT DISTINCT rtrim(sg.store_no) AS store_no, sg.goods_id FROM store_goods sg
            WHERE EXISTS (SELECT 1 FROM vendor_terms vt WHERE rtrim(vt.store_no) = rtrim(sg.store_no)
                                                        AND vt.goods_id = sg.goods_id))
SELECT c.store_no, ok.goods_id, ok.parent_id, ok.ratio
FROM ok JOIN carried c ON c.goods_id = ok.goods_id
JOIN carried p ON p.store_no = c.store_no AND p.goods_id = ok.parent_id
"""


def split_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected families of split recipes, labelled by their smallest goods id."""
    return C.split_families(Tables(spark, tables_dir).goods_parts)


SPLIT_FAMILIES_SQL = """
WITH RECURSIVE e AS (
  SELECT goods_id AS a, part_id AS b FROM goods_parts WHERE part_kind = 'split' AND tag = 0
  UNION SELECT part_id, goods_id FROM goods_parts WHERE part_kind = 'split' AND tag = 0),
reach(a, b) AS (SELECT a, a FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON e.a = reach.b)
SELECT a AS goods_id, min(b) AS family_id FROM reach GROUP BY a
"""


def conversion_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split child goods to cut per open sale demand, with its share of revenue."""
    t = Tables(spark, tables_dir)
    return C.conversion_shortfall(t.demand, t.lots, t.goods)


_MAKE = "least(need, greatest(0, running - coalesce(stock, 0)))"
CONVERSION_SHORTFALL_SQL = f"""
WITH d AS (SELECT demand_id, rtrim(store_no) AS store_no, goods_id, -open_qty AS need, open_amount
           FROM demand
           WHERE move_type = '3' AND lot_id IS NULL AND open_qty < 0
             AND goods_id IN (SELECT goods_id FROM goods WHERE (tag & 2048) <> 0)),
run AS (SELECT *, sum(need) OVER (PARTITION BY store_no, goods_id ORDER BY demand_id) AS running FROM d),
s AS (SELECT rtrim(store_no) AS store_no, goods_id, sum(available) AS stock FROM lots
      WHERE available > 0 GROUP BY 1, 2),
x AS (SELECT run.*, CAST({_MAKE} AS DECIMAL(14,3)) AS make_qty
      FROM run LEFT JOIN s USING (store_no, goods_id))
SELECT demand_id, store_no, goods_id, make_qty,
       CAST({div_round('-open_amount * make_qty', 5, 'need', 3, 2)} AS DECIMAL(14,2)) AS amount
FROM x WHERE make_qty > 0
"""


def bundle_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bundle demand replaced by demand for its live components."""
    t = Tables(spark, tables_dir)
    return C.bundle_explode(t.demand, t.goods, t.goods_parts)


_SHARE = (f"CASE WHEN tlv <> 0 THEN {div_round('amount * lv', 7, 'tlv', 5, 2)} "
          f"WHEN tpq <> 0 THEN {div_round('amount * pq', 5, 'tpq', 3, 2)} "
          f"ELSE {div_round('amount', 2, 'n', 0, 2)} END")
BUNDLE_EXPLODE_SQL = f"""
WITH p AS (SELECT DISTINCT goods_id, part_id AS component_id, part_qty FROM goods_parts
           WHERE part_kind = 'bundle' AND tag = 0),
d AS (SELECT demand_id, goods_id, qty, amount FROM demand
      WHERE goods_id IN (SELECT goods_id FROM goods WHERE goods_type = 'C')),
x AS (SELECT d.*, p.component_id, p.part_qty,
             coalesce(g.sale_price, 0) * coalesce(p.part_qty, 0) AS lv, coalesce(p.part_qty, 0) AS pq
      FROM d JOIN p ON p.goods_id = d.goods_id LEFT JOIN goods g ON g.goods_id = p.component_id),
y AS (SELECT *, sum(lv) OVER w AS tlv, sum(pq) OVER w AS tpq, count(*) OVER w AS n,
             row_number() OVER (PARTITION BY demand_id ORDER BY component_id) AS i
      FROM x WINDOW w AS (PARTITION BY demand_id)),
z AS (SELECT *, CAST({_SHARE} AS DECIMAL(14,2)) AS share FROM y)
SELECT demand_id, component_id, CAST(round(qty * part_qty, 3) AS DECIMAL(14,3)) AS qty,
       CAST(CASE WHEN i = n THEN amount - coalesce(sum(share) OVER (PARTITION BY demand_id ORDER BY component_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                 ELSE share END AS DECIMAL(14,2)) AS amount
FROM z
"""
