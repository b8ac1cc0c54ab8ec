"""Lot costing: rank lots, allocate open sale demand to them, share revenue over slices.

Allocation is the back office's nested cursor loop rewritten as set
operations. Per allocation group (store and goods, plus the bin when every
demand of the goods names one) each demand covers the interval
``(dlo, dhi]`` of running need in demand order and each lot the interval
``(llo, lhi]`` of running stock in rank order. A slice is the overlap of a
demand's and a lot's interval, and need past the last lot is the shortfall.

Overlaps are found by a sweep over interval end points, not by joining
every demand to every lot of its group: the end points of both sides are
merged in position order, and running counts and totals over the merged list
tell which demand and which lot each segment belongs to. All running totals
go through :func:`lotbook.operators.scan.prefix_sums`, so a group holding a
large share of the rows is spread over many tasks. Goods whose demand mixes
binned and unbinned rows share lots in a way intervals cannot express; they
take a sequential pass per goods in a grouped pandas function.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.codes import CLEARABLE_RECORD, code
from lotbook.functions.money import MONEY, QTY, UNIT_COST, r2, r4, value
from lotbook.operators.scan import prefix_sums

GROUP = ["store_no", "goods_id", "_gbin"]


def mode_class(mode: Column) -> Column:
    """Consumption class of a lot's trade mode: outright, consignment, agency, the rest."""
    return (F.when(mode == "1", F.lit(0)).when(mode == "4", F.lit(1))
            .when(mode == "6", F.lit(2)).otherwise(F.lit(3)))


DEFAULT_PRIORITY = "123"


def rank_order(priority: str = DEFAULT_PRIORITY) -> list[Column]:
    """Lot priority as a permutation of three keys, then the lot id as text.

    '1' is the trade mode class (outright, consignment, agency, the rest),
    '2' the lowest unit cost and '3' the oldest lot (production day, else lot
    day). Anything but a permutation of '123' means the default '123', so by
    default the cheapest lot within a mode goes first, not the oldest.
    """
    keys = {"1": mode_class(F.col("mode")), "2": F.col("price"),
            "3": F.coalesce(F.col("produce_date"), F.col("lot_date"))}
    if sorted(priority or "") != ["1", "2", "3"]:
        priority = DEFAULT_PRIORITY
    return [keys[k] for k in priority] + [F.col("lot_id").cast("string")]


def available_lots(lots: DataFrame) -> DataFrame:
    return lots.filter(F.col("available") > 0).withColumns(
        {"store_no": code("store_no"), "bin_no": code("bin_no")})


def lot_priority(lots: DataFrame, partitions: int | None = None, priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Each lot with stock, ranked 1, 2, ... within its store and goods."""
    ranked = prefix_sums(available_lots(lots), ["store_no", "goods_id"], rank_order(priority),
                         {"rank": F.lit(1)}, partitions)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def open_sales(demand: DataFrame) -> DataFrame:
    """Sale demand still to cost: type 3, not a true-up, open quantity below zero."""
    return (demand.filter((F.col("move_type") == "3") & F.col("lot_id").isNull() & (F.col("open_qty") < 0))
            .withColumns({"store_no": code("store_no"), "bin_no": code("bin_no")})
            .withColumn("need", (-F.col("open_qty")).cast(QTY)))


def _classify(d: DataFrame) -> DataFrame:
    """'pooled' (no demand names a bin), 'binned' (all do) or 'mixed', per store and goods."""
    return d.groupBy("store_no", "goods_id").agg(
        F.count("bin_no").alias("_nb"), F.count(F.lit(1)).alias("_nd")).select(
        "store_no", "goods_id",
        F.when(F.col("_nb") == 0, F.lit("pooled")).when(F.col("_nb") == F.col("_nd"), F.lit("binned"))
        .otherwise(F.lit("mixed")).alias("_class"))


SLICE_SCHEMA = "demand_id bigint, lot_id bigint, qty decimal(14,3), pos decimal(24,3)"


def _on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _sweep(d: DataFrame, lots: DataFrame, partitions: int | None, priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Slices of pooled and binned groups by an end-point sweep."""
    ld = prefix_sums(lots.select(*GROUP, "lot_id", "available", "mode", "price", "produce_date", "lot_date"),
                     GROUP, rank_order(priority), {"lhi": F.col("available"), "lseq": F.lit(1)}, partitions)
    dd = prefix_sums(d.select(*GROUP, "demand_id", "need"), GROUP, [F.col("demand_id")],
                     {"dhi": F.col("need"), "dseq": F.lit(1)}, partitions)
    ev = (dd.select(*GROUP, F.col("dhi").alias("pos"), F.lit(0).alias("t"), F.col("need").alias("amt"))
          .unionByName(ld.select(*GROUP, F.col("lhi").alias("pos"), F.lit(1).alias("t"),
                                 F.col("available").alias("amt"))))
    is_d = F.when(F.col("t") == 0, F.lit(1)).otherwise(F.lit(0))
    is_l = 1 - is_d
    ev = prefix_sums(ev, GROUP, [F.col("pos"), F.col("t")],
                     {"cd": is_d, "cl": is_l, "sd": is_d * F.col("amt"), "sl": is_l * F.col("amt")},
                     partitions)
    d_event = F.col("t") == 0
    seg = ev.select(
        *GROUP, "pos",
        F.when(d_event, F.col("cd")).otherwise(F.col("cd") + 1).alias("dseq"),
        F.when(d_event, F.col("cl") + 1).otherwise(F.col("cl")).alias("lseq"),
        F.when(d_event, F.greatest(F.col("pos") - F.col("amt"), F.col("sl")))
        .otherwise(F.greatest(F.col("sd"), F.col("pos") - F.col("amt"))).alias("start"))
    seg = seg.withColumn("qty", (F.col("pos") - F.col("start")).cast(QTY)).filter(F.col("qty") > 0)
    dk = dd.select(*[F.col(g).alias(f"_d{g}") for g in GROUP], F.col("dseq").alias("_dseq"), "demand_id")
    lk = ld.select(*[F.col(g).alias(f"_l{g}") for g in GROUP], F.col("lseq").alias("_lseq"), "lot_id")
    on_d = F.col("dseq") == F.col("_dseq")
    on_l = F.col("lseq") == F.col("_lseq")
    for g in GROUP:
        on_d = on_d & F.col(g).eqNullSafe(F.col(f"_d{g}"))
        on_l = on_l & F.col(g).eqNullSafe(F.col(f"_l{g}"))
    x = seg.join(dk, on_d, "inner").join(lk, on_l, "left")
    return x.select("demand_id", "lot_id", "qty", F.col("pos").cast("decimal(24,3)").alias("pos"))


def _sequential(pdf_d: pd.DataFrame, pdf_l: pd.DataFrame) -> pd.DataFrame:
    """Greedy allocation of one goods' demand in id order; binned demand uses its bin only."""
    rows = []
    if pdf_d.empty:
        return pd.DataFrame(rows, columns=["demand_id", "lot_id", "qty", "pos"])
    lots = pdf_l.sort_values("_rank").to_dict("records")
    left = [Decimal(r["available"]) for r in lots]
    pos = Decimal(0)
    for dem in pdf_d.sort_values("demand_id").to_dict("records"):
        need = Decimal(dem["need"])
        for i, lot in enumerate(lots):
            if need <= 0:
                break
            if dem["bin_no"] is not None and lot["bin_no"] != dem["bin_no"]:
                continue
            take = min(need, left[i])
            if take > 0:
                left[i] -= take
                need -= take
                pos += take
                rows.append((dem["demand_id"], lot["lot_id"], take, pos))
        if need > 0:
            pos += need
            rows.append((dem["demand_id"], None, need, pos))
    return pd.DataFrame(rows, columns=["demand_id", "lot_id", "qty", "pos"])


def _mixed(d: DataFrame, lots: DataFrame, priority: str = DEFAULT_PRIORITY) -> DataFrame:
    w = Window.partitionBy("store_no", "goods_id").orderBy(*rank_order(priority))
    lr = lots.withColumn("_rank", F.row_number().over(w)).select(
        "store_no", "goods_id", "lot_id", "available", "bin_no", "_rank")
    dd = d.select("store_no", "goods_id", "demand_id", "need", "bin_no")
    return (dd.groupBy("store_no", "goods_id").cogroup(lr.groupBy("store_no", "goods_id"))
            .applyInPandas(_sequential, SLICE_SCHEMA))


def lot_allocate(demand: DataFrame, lots: DataFrame, partitions: int | None = None,
                 priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Slices (demand_id, seq, lot_id, qty): open sale demand served from ranked lots.

    Demands are served in id order; each takes what the lots of its group
    still hold, in rank order. Unmet need is a last slice with a null lot.
    """
    return allocate_needs(open_sales(demand), lots, partitions, priority)


def allocate_needs(d: DataFrame, lots: DataFrame, partitions: int | None = None,
                   priority: str = DEFAULT_PRIORITY) -> DataFrame:
    """Slices of any needs (demand_id, store_no, goods_id, bin_no, need) served from ranked lots."""
    cls = _classify(d)
    d = d.join(cls, ["store_no", "goods_id"], "inner")
    lots = available_lots(lots).join(cls, ["store_no", "goods_id"], "inner")
    binned = F.col("_class") == "binned"
    d = d.withColumn("_gbin", F.when(binned, F.col("bin_no")))
    lots = lots.withColumn("_gbin", F.when(binned, F.col("bin_no"))).filter(
        ~binned | F.col("bin_no").isNotNull())
    sweep = _sweep(d.filter(F.col("_class") != "mixed"), lots.filter(F.col("_class") != "mixed"),
                   partitions, priority)
    mixed = _mixed(d.filter(F.col("_class") == "mixed"), lots.filter(F.col("_class") == "mixed"), priority)
    slices = sweep.unionByName(mixed)
    w = Window.partitionBy("demand_id").orderBy("pos")
    return slices.withColumn("seq", F.row_number().over(w)).select(
        "demand_id", "seq", "lot_id", F.col("qty").cast(QTY).alias("qty"))


def amount_prorate(slices: DataFrame, demand: DataFrame) -> DataFrame:
    """Each slice's share of its demand's revenue, dividing what remains; the last takes the rest.

    Per slice in seq order: amount = r2(remaining amount / remaining qty x qty).
    The recurrence is folded per demand with ``aggregate`` over its slices,
    which stay few per demand; the accumulator is cast back to its decimal
    type at every step so each share is rounded exactly as posted.
    """
    d = demand.select("demand_id", (-F.col("open_amount")).cast("decimal(18,2)").alias("_amt"),
                      (-F.col("open_qty")).cast("decimal(18,3)").alias("_qty"))
    g = slices.groupBy("demand_id").agg(
        F.array_sort(F.collect_list(F.struct("seq", "qty"))).alias("_s"))
    x = g.join(d, "demand_id", "inner")
    empty = F.array().cast("array<struct<seq:int,amount:decimal(14,2)>>")
    init = F.struct(F.col("_amt").alias("a"), F.col("_qty").alias("q"), empty.alias("out"))

    def step(acc, s):
        last = s["seq"] == F.size(F.col("_s"))
        share = F.when(last, acc["a"]).otherwise(
            F.round(acc["a"] / acc["q"] * s["qty"], 2)).cast("decimal(18,2)")
        return F.struct((acc["a"] - share).cast("decimal(18,2)").alias("a"),
                        (acc["q"] - s["qty"]).cast("decimal(18,3)").alias("q"),
                        F.concat(acc["out"], F.array(F.struct(s["seq"].alias("seq"),
                                                              share.cast(MONEY).alias("amount"))))
                        .alias("out"))

    folded = x.select("demand_id", F.aggregate("_s", init, step)["out"].alias("_o"),
                      F.col("_s"))
    out = folded.select("demand_id", F.arrays_zip("_s", "_o").alias("_z")).select(
        "demand_id", F.explode("_z").alias("z"))
    return out.select("demand_id", F.col("z._s.seq").alias("seq"), F.col("z._s.qty").alias("qty"),
                      F.col("z._o.amount").alias("amount"))


def agency_cost(slices: DataFrame, lots: DataFrame, vendor_terms: DataFrame) -> DataFrame:
    """Unit cost of agency slices: revenue less the vendor's commission, per unit.

    ``slices`` carry amounts (see :func:`amount_prorate`). The ratio is the
    vendor's real commission percent / 100, else the lot's own ratio.
    """
    lt = lots.filter(F.col("mode") == "6").select(
        "lot_id", code("store_no").alias("store_no"), "goods_id", "vendor_id",
        F.col("ratio").alias("_lot_ratio")).dropDuplicates(["lot_id"])
    vt = (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id", "real_pct")
          .dropDuplicates(["store_no", "goods_id", "vendor_id"]))
    x = slices.join(lt, "lot_id", "inner").join(vt, ["store_no", "goods_id", "vendor_id"], "left")
    ratio = F.coalesce(F.col("real_pct") / F.lit(100), F.col("_lot_ratio")).cast("decimal(12,6)")
    return x.select("demand_id", "seq", "lot_id", ratio.alias("ratio"),
                    r4(F.col("amount") * (F.lit(1) - ratio) / F.col("qty")).alias("unit_cost"))


def lot_terms_backfill(lots: DataFrame, vendor_terms: DataFrame, contracts: DataFrame) -> DataFrame:
    """Missing lot contracts from supply terms; missing modes from contract, terms, else '1'."""
    vt = (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id",
                              code("contract_no").alias("_vc"), F.col("mode").alias("_vm"))
          .dropDuplicates(["store_no", "goods_id", "vendor_id"]))
    c = contracts.select(code("contract_no").alias("_cn"), F.col("mode").alias("_cm")).dropDuplicates(["_cn"])
    x = lots.withColumns({"store_no": code("store_no"), "contract_no": code("contract_no")}).join(
        vt, ["store_no", "goods_id", "vendor_id"], "left")
    x = x.withColumn("contract_no", F.coalesce("contract_no", "_vc"))
    x = x.join(c, x.contract_no == c._cn, "left")
    return x.withColumn("mode", F.coalesce(F.col("mode"), F.col("_cm"), F.col("_vm"), F.lit("1"))).drop(
        "_vc", "_vm", "_cn", "_cm")


def lot_balance() -> Column:
    return F.col("available") + F.col("locked") - F.col("pending")


def open_returns(demand: DataFrame) -> DataFrame:
    return (demand.filter((F.col("move_type") == "10") & (F.col("open_qty") > 0))
            .withColumns({"store_no": code("store_no"), "bin_no": code("bin_no")}))


def restock_lots(lots: DataFrame) -> DataFrame:
    """The one lot per store, goods and bin that takes customer returns.

    Candidates hold no negative balance, a price of at least 0 and were not
    opened by an oversell or a loss; lowest lot id first, except that empty
    lots marked clearable come after all others. One aggregation per key,
    combined map-side, so a hot key costs nothing extra.
    """
    l = lots.withColumns({"store_no": code("store_no"), "bin_no": code("bin_no")}).filter(
        (lot_balance() >= 0) & (F.col("price") >= 0) & ~F.col("move_type").isin("3", "8"))
    clearable = F.coalesce((lot_balance() == 0) & F.col("record_no").contains(CLEARABLE_RECORD),
                           F.lit(False))
    best = l.groupBy("store_no", "goods_id", "bin_no").agg(
        F.min(F.struct(clearable.cast("int").alias("c"), F.col("lot_id").alias("lot_id"))).alias("_b"))
    chosen = best.select("store_no", "goods_id", "bin_no", F.col("_b.lot_id").alias("lot_id"))
    return chosen.join(lots.select("lot_id", F.col("price").alias("lot_price")).dropDuplicates(["lot_id"]),
                       "lot_id", "inner")


def return_restock(demand: DataFrame, lots: DataFrame) -> DataFrame:
    """Each customer return put back into its key's restock lot, at that lot's cost."""
    r = open_returns(demand)
    best = restock_lots(lots)
    x = r.join(best, _on(r, best, ["store_no", "goods_id", "bin_no"]), "inner")
    return x.select(r.demand_id, best.lot_id, r.open_qty.cast(QTY).alias("qty"),
                    best.lot_price.cast(UNIT_COST).alias("price"),
                    value(r.open_qty, best.lot_price).alias("cost"))
