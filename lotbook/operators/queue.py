"""The whole open costing queue: what there is to cost, and what was left of it.

Bundles are not stocked. Their demand becomes one need per component, so a run
works on needs, numbered in demand order; everything else is a need of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.functions.codes import code
from lotbook.functions.money import MONEY, QTY
from lotbook.operators.conversion import bundle_explode, live_components
from lotbook.operators.costing import dense_ids
from lotbook.operators.ledger import dc_sites

NO_BIN = "DC sale without a bin"
NO_COMPONENT = "bundle without a live component"
BEYOND_BIN = "beyond the stock of the DC's bin"
STILL_SHORT = "split goods still short after cutting"
SHORT_COMPONENT = "a component of the bundle is short"
NOT_COVERED = "oversold goods not yet covered by stock"

NEST_LEVELS = 16      # of bundles within bundles; deeper ones contain themselves


def open_queue(demand: DataFrame) -> DataFrame:
    """Sales and customer returns that are still open, in quantity or in amount alone."""
    kind, qty = F.col("move_type"), F.col("open_qty")
    waits = (((kind == "3") & (qty < 0)) | ((kind == "10") & (qty > 0))
             | (kind.isin("3", "10") & (qty == 0) & (F.col("open_amount") != 0)))
    bin_no = code("bin_no")
    return demand.filter(waits).withColumns({"store_no": code("store_no"), "bin_no": F.when(bin_no != "", bin_no)})


def stocked_components(goods_parts: DataFrame, goods: DataFrame) -> DataFrame:
    """Live bundle parts down to goods that are no bundles themselves, as rows of ``goods_parts``.

    A bundle with a part that comes to nothing has none.
    """
    bundles = goods.filter(F.col("goods_type") == "C").select(F.col("goods_id").alias("component_id")).distinct()
    direct = live_components(goods_parts)
    found = direct
    for _ in range(NEST_LEVELS):
        inner = found.join(bundles, "component_id", "left_semi")
        if inner.isEmpty():
            break
        below = direct.select(F.col("goods_id").alias("component_id"), F.col("component_id").alias("_c"),
                              F.col("part_qty").alias("_q"))
        deeper = inner.join(below, "component_id", "left").select(
            "goods_id", F.col("_c").alias("component_id"), (F.col("part_qty") * F.col("_q")).cast(QTY).alias("part_qty"))
        found = found.join(bundles, "component_id", "left_anti").select(*deeper.columns).unionByName(deeper)
    broken = found.filter(F.col("component_id").isNull()).unionByName(found.join(bundles, "component_id", "left_semi").select(
        *found.columns)).select("goods_id").distinct()
    found = found.join(broken, "goods_id", "left_anti").groupBy("goods_id", "component_id").agg(F.sum("part_qty").alias("part_qty"))
    return found.select("goods_id", F.col("component_id").alias("part_id"), F.lit("bundle").alias("part_kind"),
                        F.lit(0).alias("tag"), F.col("part_qty").cast(QTY).alias("part_qty"))


NEED_COLUMNS = ["of_demand", "in_bundle", "store_no", "goods_id", "move_type", "open_qty", "open_amount", "bin_no", "lot_id"]


def queue_needs(queue: DataFrame, goods: DataFrame, goods_parts: DataFrame) -> DataFrame:
    """One row per goods to cost. ``demand_id`` numbers the needs in demand order; ``of_demand`` is the queue's id.

    Demand that names the lot it was oversold on stays whole, whatever its goods.
    """
    bundles = goods.filter(F.col("goods_type") == "C").select("goods_id").distinct()
    whole = queue.filter(F.col("lot_id").isNotNull()).unionByName(
        queue.filter(F.col("lot_id").isNull()).join(bundles, "goods_id", "left_anti").select(*queue.columns))
    sold = queue.filter(F.col("lot_id").isNull()).select(
        "demand_id", "goods_id", F.col("open_qty").alias("qty"), F.col("open_amount").alias("amount"))
    parts = bundle_explode(sold, goods, stocked_components(goods_parts, goods))
    of_bundle = parts.join(queue.drop("goods_id", "open_qty", "open_amount", "qty", "amount"), "demand_id").select(
        F.col("demand_id").alias("of_demand"), F.lit(True).alias("in_bundle"), "store_no",
        F.col("component_id").alias("goods_id"), "move_type", F.col("qty").alias("open_qty"), F.col("amount").alias("open_amount"),
        "bin_no", "lot_id")
    needs = whole.withColumnRenamed("demand_id", "of_demand").withColumn("in_bundle", F.lit(False)).select(*NEED_COLUMNS)
    return dense_ids(needs.unionByName(of_bundle), [F.col("of_demand"), F.col("goods_id")], 0, "demand_id")


def without_terms(queue: DataFrame, needs: DataFrame, stores: DataFrame) -> DataFrame:
    """``of_demand, reason`` of demand that no run can cost: bundles without component, DC sales without a bin."""
    empty = queue.join(needs.select(F.col("of_demand").alias("demand_id")), "demand_id", "left_anti").select(
        F.col("demand_id").alias("of_demand"), F.lit(NO_COMPONENT).alias("reason"))
    homeless = queue.filter((F.col("move_type") == "3") & F.col("lot_id").isNull() & F.col("bin_no").isNull()).join(
        dc_sites(stores, live_only=False), "store_no", "left_semi").select(
        F.col("demand_id").alias("of_demand"), F.lit(NO_BIN).alias("reason"))
    return empty.unionByName(homeless).groupBy("of_demand").agg(F.min("reason").alias("reason"))


def queue_report(queue: DataFrame, whole: DataFrame, parts: list[DataFrame]) -> DataFrame:
    """What was posted and what was left of each open demand, signed like the queue; both add up to it.

    ``whole`` (``of_demand, reason``) names demand left as it was; ``parts`` add ``left_qty, left_amount`` to these columns.
    """
    some = reduce(DataFrame.unionByName, parts).groupBy("of_demand").agg(
        F.sum("left_qty").alias("_q"), F.sum("left_amount").alias("_a"), F.min("reason").alias("_r"))
    x = (queue.select(F.col("demand_id").alias("of_demand"), "open_qty", "open_amount")
         .join(whole, "of_demand", "left").join(some, "of_demand", "left"))
    kept = F.col("reason").isNotNull()
    x = x.withColumns({
        "left_qty": F.when(kept, F.col("open_qty")).otherwise(F.coalesce("_q", F.lit(0))).cast(QTY),
        "left_amount": F.when(kept, F.col("open_amount")).otherwise(F.coalesce("_a", F.lit(0))).cast(MONEY)})
    return x.select(
        F.col("of_demand").alias("demand_id"), F.col("open_qty").cast(QTY).alias("open_qty"),
        F.col("open_amount").cast(MONEY).alias("open_amount"), (F.col("open_qty") - F.col("left_qty")).cast(QTY).alias("posted_qty"),
        (F.col("open_amount") - F.col("left_amount")).cast(MONEY).alias("posted_amount"), "left_qty", "left_amount",
        F.coalesce("reason", "_r").alias("reason"))
