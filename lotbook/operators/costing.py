"""Costing runs: default costs, sale and return costing, and what a run writes.

A run takes the open demand queue and the lots as they stand and returns
frames for everything it changes: new movements, sale cost lines, lot
deltas and new lots, lot audit rows and refreshed stock accounts. Nothing is
updated in place; the next state is the old state plus these deltas.

New ids (lots, movements) continue after the highest id in use, numbered in
creation order through skew-safe prefix sums, so no step ever numbers rows
in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.codes import (GOODS_SPLIT_CHILD, UNKNOWN_CONTRACT, UNKNOWN_VENDOR, bit_set, code)
from lotbook.functions.money import MONEY, QTY, RATIO, TAX, UNIT_COST, div, r2, r4
from lotbook.operators import allocation as A
from lotbook.operators.ledger import as_date, dc_sites
from lotbook.operators.scan import prefix_sums

DEFAULT_COLUMNS = ["store_no", "goods_id", "price", "tax", "vendor_id", "contract_no", "mode", "tier"]


def _in_force(contracts: DataFrame) -> DataFrame:
    return contracts.filter(F.col("tag").bitwiseAND(3) == 2)


def _terms(price: Column, tax: Column, vendor: Column, contract: Column, mode: Column, tier: int) -> Column:
    return F.struct(price.cast(UNIT_COST).alias("price"), tax.cast(TAX).alias("tax"),
                    vendor.cast("bigint").alias("vendor_id"), contract.alias("contract_no"),
                    mode.alias("mode"), F.lit(tier).alias("tier"))


def default_cost(store_goods: DataFrame, vendor_terms: DataFrame, contracts: DataFrame, goods: DataFrame,
                 last_costs: DataFrame | None = None, keys: DataFrame | None = None) -> DataFrame:
    """Fallback cost, tax, vendor, contract and trade mode of every carried store and goods.

    The first of seven tiers that hits wins: (1) the last cost kept for the
    goods; (2) the last purchase price with its vendor's terms, else a
    contract in force of that vendor (lowest number); (3) the main vendor's
    terms; (4) any vendor's terms, lowest mode then latest update; (5) the
    average stock price with the store's sales tax; (6) the store's sale
    price; (7) the goods' sale price with its sales tax, else 0. In trade
    mode 6 (agency) tiers 3 and 4 give the vendor's commission ratio instead
    of a price. Tiers 5 to 7 use the unknown vendor and contract and mode 1.
    One left join per tier on (store, goods) and a coalesce over structs.
    ``keys`` adds (store_no, goods_id) pairs to cost beyond the carried ones,
    such as demand for goods a store does not carry.
    """
    sg = (store_goods.select(code("store_no").alias("store_no"), "goods_id", "main_vendor_id",
                             F.col("sale_price").alias("_sp"), F.col("sale_tax").alias("_st"),
                             "avg_stock_price", "last_buy_price", "last_vendor_id")
          .dropDuplicates(["store_no", "goods_id"]))
    vt = (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id",
                              code("contract_no").alias("contract_no"), "mode", "buy_price", "tax", "real_pct",
                              "updated_at")
          .dropDuplicates(["store_no", "goods_id", "vendor_id"]))
    carried = sg.select("store_no", "goods_id")
    keys = carried if keys is None else carried.unionByName(
        keys.select(code("store_no").alias("store_no"), "goods_id")).distinct()
    tiers = []
    if last_costs is not None:
        lc = (last_costs.select(code("store_no").alias("store_no"), "goods_id", "price", "tax", "vendor_id",
                                code("contract_no").alias("contract_no"), "mode")
              .dropDuplicates(["store_no", "goods_id"]))
        t1 = lc.select("store_no", "goods_id", _terms(F.col("price"), F.col("tax"), F.col("vendor_id"),
                                                      F.col("contract_no"), F.col("mode"), 1).alias("t"))
        tiers.append(t1)
    # Tier 2: last purchase price with the last vendor's terms, else its lowest contract in force.
    cf = (_in_force(contracts).select("vendor_id", code("contract_no").alias("_c"), F.col("mode").alias("_cm"),
                                      F.col("buy_tax_pct"))
          .groupBy("vendor_id").agg(F.min(F.struct("_c", "_cm", "buy_tax_pct")).alias("_k")))
    lp = sg.filter((F.col("last_buy_price") > 0) & F.col("last_vendor_id").isNotNull()).select(
        "store_no", "goods_id", "last_buy_price", F.col("last_vendor_id").alias("vendor_id"))
    lp = lp.join(vt.select("store_no", "goods_id", "vendor_id", F.col("contract_no").alias("_vc"),
                           F.col("mode").alias("_vm"), F.col("tax").alias("_vt")),
                 ["store_no", "goods_id", "vendor_id"], "left").join(cf, "vendor_id", "left")
    lp = lp.filter(F.col("_vc").isNotNull() | F.col("_k").isNotNull())
    contract_tax = (F.lit(1) + F.coalesce(F.col("_k.buy_tax_pct"), F.lit(0)) / 100)
    t2 = lp.select("store_no", "goods_id", _terms(
        F.col("last_buy_price"), F.coalesce(F.col("_vt"), contract_tax), F.col("vendor_id"),
        F.coalesce(F.col("_vc"), F.col("_k._c")), F.coalesce(F.col("_vm"), F.col("_k._cm"), F.lit("1")), 2).alias("t"))
    tiers.append(t2)

    def priced(tier):
        price = F.when(F.col("mode") == "6", F.col("real_pct") / 100).otherwise(F.col("buy_price"))
        return _terms(price, F.col("tax"), F.col("vendor_id"), F.col("contract_no"), F.col("mode"), tier)

    main = sg.select("store_no", "goods_id", F.col("main_vendor_id").alias("vendor_id")).join(
        vt, ["store_no", "goods_id", "vendor_id"], "inner")
    tiers.append(main.select("store_no", "goods_id", priced(3).alias("t")))
    anyv = vt.groupBy("store_no", "goods_id").agg(F.min_by(F.struct(*vt.columns), F.struct(
        F.coalesce(F.col("mode"), F.lit("~")), -F.unix_micros(F.coalesce(F.col("updated_at"), F.lit(
            dt.datetime(1970, 1, 2)).cast("timestamp"))), F.col("vendor_id"))).alias("_v")).select("_v.*")
    tiers.append(anyv.select("store_no", "goods_id", priced(4).alias("t")))
    unknown = (F.lit(UNKNOWN_VENDOR), F.lit(UNKNOWN_CONTRACT), F.lit("1"))
    t5 = sg.filter(F.col("avg_stock_price") > 0).select("store_no", "goods_id", _terms(
        F.col("avg_stock_price"), F.coalesce(F.col("_st"), F.lit(1)), *unknown, 5).alias("t"))
    t6 = sg.filter(F.col("_sp") > 0).select("store_no", "goods_id", _terms(F.col("_sp"), F.lit(1), *unknown, 6)
                                            .alias("t"))
    g = goods.select("goods_id", F.col("sale_price").alias("_gp"), "sale_tax_pct").dropDuplicates(["goods_id"])
    t7 = keys.join(g, "goods_id", "left").select("store_no", "goods_id", _terms(
        F.coalesce(F.col("_gp"), F.lit(0)),
        F.when(F.col("_gp").isNotNull(), F.lit(1) + F.coalesce(F.col("sale_tax_pct"), F.lit(0)) / 100)
        .otherwise(F.lit(1)), *unknown, 7).alias("t"))
    tiers += [t5, t6, t7]
    x = keys
    for i, t in enumerate(tiers):
        x = x.join(t.withColumnRenamed("t", f"_t{i}"), ["store_no", "goods_id"], "left")
    best = F.coalesce(*[F.col(f"_t{i}") for i in range(len(tiers))])
    return x.select("store_no", "goods_id", best.alias("_b")).select("store_no", "goods_id", "_b.*")


# ---------------------------------------------------------------- ids and numbering

def dense_ids(df: DataFrame, order: list[Column], start: Column | int, name: str,
              partitions: int | None = None) -> DataFrame:
    """Number rows start + 1, start + 2, ... in ``order`` across all rows without one task doing it."""
    x = prefix_sums(df.withColumn("_all", F.lit(0)), ["_all"], order, {"_n": F.lit(1)}, partitions)
    start = F.lit(start) if isinstance(start, int) else start
    return x.withColumn(name, (start + F.col("_n")).cast("bigint")).drop("_all", "_n")


def max_id(df: DataFrame, col: str) -> Column:
    """The highest value of ``col`` (0 when empty), read once and used as a literal."""
    return F.lit(df.agg(F.coalesce(F.max(col), F.lit(0))).first()[0])


# ---------------------------------------------------------------- demand and its receipt line

def demand_lines(demand: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipt line of POS demand from its paper number: receipt, item, price, discount, clerk, card."""
    from lotbook.operators.intake import PAPER_PATTERN, distinct_lines, distinct_receipts
    d = demand.select("demand_id", code("store_no").alias("_s"), F.col("trade_date").alias("_td"),
                      "paper_no").filter(F.col("paper_no").rlike(PAPER_PATTERN))
    d = d.select("demand_id", "_s", "_td", F.substring("paper_no", 1, 3).alias("_pos"),
                 F.substring("paper_no", 4, 4).cast("int").alias("_serial"),
                 F.substring("paper_no", 8, 3).cast("int").alias("item"))
    r = (distinct_receipts(receipts).select("receipt_id", code("store_no").alias("_s"), F.col("trade_date").alias("_td"),
                                            code("pos_no").alias("_pos"), F.col("serial").alias("_serial"), "card_no")
         .dropDuplicates(["_s", "_td", "_pos", "_serial"]))
    ln = distinct_lines(lines).select("receipt_id", "item", F.col("sale_price").alias("_lp"), "discount", "clerk_no")
    x = d.join(r, ["_s", "_td", "_pos", "_serial"], "inner").join(ln, ["receipt_id", "item"], "left")
    return x.select("demand_id", "receipt_id", "item", r2(F.col("_lp")).alias("sale_price"),
                    F.col("discount").cast(MONEY).alias("discount"), code("clerk_no").alias("clerk_no"), "card_no")


def prorate(slices: DataFrame, demand: DataFrame, discounts: DataFrame | None = None) -> DataFrame:
    """Amount and discount of each slice, dividing what remains; the last slice takes the rest.

    Amount = r2(remaining amount / remaining qty x qty); discount =
    r2(amount / remaining amount x remaining discount), or all that remains
    when the remaining amount is 0. ``demand`` gives the (stock-signed) open
    quantity and amount, ``discounts`` (demand_id, discount) the discount.
    """
    d = demand.select("demand_id", F.abs(F.col("open_amount")).cast("decimal(18,2)").alias("_amt"),
                      F.abs(F.col("open_qty")).cast("decimal(18,3)").alias("_qty"))
    if discounts is not None:
        d = d.join(discounts.select("demand_id", F.col("discount").alias("_disc")), "demand_id", "left")
    else:
        d = d.withColumn("_disc", F.lit(None))
    d = d.withColumn("_disc", F.coalesce(F.col("_disc"), F.lit(0)).cast("decimal(18,2)"))
    g = slices.groupBy("demand_id").agg(F.array_sort(F.collect_list(F.struct("seq", "qty"))).alias("_s"))
    x = g.join(d, "demand_id", "inner")
    empty = F.array().cast("array<struct<seq:int,amount:decimal(14,2),discount:decimal(14,2)>>")
    init = F.struct(F.col("_amt").alias("a"), F.col("_qty").alias("q"), F.col("_disc").alias("d"), empty.alias("out"))

    def step(acc, s):
        last = s["seq"] == F.size(F.col("_s"))
        share = F.when(last | (acc["q"] == 0), acc["a"]).otherwise(
            F.round(acc["a"] / acc["q"] * s["qty"], 2)).cast("decimal(18,2)")
        disc = F.when((acc["a"] == 0) | last, acc["d"]).otherwise(
            F.round(share / acc["a"] * acc["d"], 2)).cast("decimal(18,2)")
        return F.struct((acc["a"] - share).cast("decimal(18,2)").alias("a"),
                        (acc["q"] - s["qty"]).cast("decimal(18,3)").alias("q"),
                        (acc["d"] - disc).cast("decimal(18,2)").alias("d"),
                        F.concat(acc["out"], F.array(F.struct(s["seq"].alias("seq"), share.cast(MONEY).alias("amount"),
                                                              disc.cast(MONEY).alias("discount")))).alias("out"))

    folded = x.select("demand_id", F.aggregate("_s", init, step)["out"].alias("_o"))
    return folded.select("demand_id", F.explode("_o").alias("z")).select("demand_id", "z.seq", "z.amount",
                                                                            "z.discount")


# ---------------------------------------------------------------- sale costing

def _lot_terms(lots: DataFrame, vendor_terms: DataFrame, contracts: DataFrame) -> DataFrame:
    t = A.lot_terms_backfill(lots, vendor_terms, contracts)
    return t.select("lot_id", F.col("vendor_id").alias("_lv"), F.col("contract_no").alias("_lc"),
                    F.col("mode").alias("_lm"), F.col("tax").alias("_lt"), F.col("price").alias("_lp"),
                    F.col("price2").alias("_lp2"), F.col("ratio").alias("_lr"), F.col("bin_no").alias("_lb")
                    ).dropDuplicates(["lot_id"])


def _real_pct(vendor_terms: DataFrame) -> DataFrame:
    return (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id",
                                F.col("real_pct").alias("_rp"))
            .dropDuplicates(["store_no", "goods_id", "vendor_id"]))


def cost_sales(demand: DataFrame, lots: DataFrame, vendor_terms: DataFrame, contracts: DataFrame,
               defaults: DataFrame, goods: DataFrame, stores: DataFrame, discounts: DataFrame | None = None,
               partitions: int | None = None) -> DataFrame:
    """Costed slices of open sale demand: real lots first, the shortfall at the default cost.

    One row per slice: demand, seq, store, goods, bin, lot (null for the
    shortfall), qty, amount share, vendor, contract, mode, tax, unit cost
    (``price``), second cost (``price2``, real lots only) and ``provisional``.
    Shortfalls of DCs and of split goods cannot be costed provisionally and
    are flagged ``blocked``.
    """
    d = A.open_sales(demand)
    slices = A.allocate_needs(d, lots, partitions)
    shares = prorate(slices, d, discounts)
    x = (slices.join(shares, ["demand_id", "seq"]).join(
        d.select("demand_id", "store_no", "goods_id", "bin_no"), "demand_id"))
    x = x.join(_lot_terms(lots, vendor_terms, contracts), "lot_id", "left")
    x = x.join(_real_pct(vendor_terms).withColumnRenamed("vendor_id", "_lv"), ["store_no", "goods_id", "_lv"], "left")
    dflt = defaults.select("store_no", "goods_id", F.col("price").alias("_dp"), F.col("tax").alias("_dt"),
                           F.col("vendor_id").alias("_dv"), F.col("contract_no").alias("_dc"),
                           F.col("mode").alias("_dm"))
    x = x.join(dflt, ["store_no", "goods_id"], "left")
    real = F.col("lot_id").isNotNull()
    mode = F.when(real, F.col("_lm")).otherwise(F.coalesce(F.col("_dm"), F.lit("1")))
    ratio = F.when(real, F.coalesce(F.col("_rp") / 100, F.col("_lr"))).otherwise(
        F.when((F.col("_dp") > 0) & (F.col("_dp") < 1), F.col("_dp")))
    agency_cost = r4(div(F.col("amount") * (F.lit(1) - ratio), F.col("qty")))
    base = F.when(real, F.col("_lp")).otherwise(F.coalesce(F.col("_dp"), F.lit(0)))
    price = F.when((mode == "6") & ratio.isNotNull(), agency_cost).otherwise(base).cast(UNIT_COST)
    split_child = goods.filter(bit_set("tag", GOODS_SPLIT_CHILD)).select("goods_id", F.lit(True).alias("_split"))
    dcs = dc_sites(stores, live_only=False).withColumn("_dc_site", F.lit(True))
    # Both sides grow with the masters: adaptive execution broadcasts them when they are small.
    x = x.join(split_child, "goods_id", "left").join(dcs, "store_no", "left")
    return x.select(
        "demand_id", "seq", "store_no", "goods_id", "bin_no", "lot_id", "qty", "amount", "discount",
        F.when(real, F.col("_lv")).otherwise(F.col("_dv")).alias("vendor_id"),
        F.when(real, F.col("_lc")).otherwise(F.col("_dc")).alias("contract_no"),
        mode.alias("mode"), F.when(real, F.col("_lt")).otherwise(F.coalesce(F.col("_dt"), F.lit(1))).cast(TAX)
        .alias("tax"), price.alias("price"), F.when(real, F.col("_lp2")).cast(UNIT_COST).alias("price2"),
        ratio.cast("decimal(12,6)").alias("ratio"), (~real).alias("provisional"),
        (~real & (F.coalesce(F.col("_split"), F.lit(False)) | F.coalesce(F.col("_dc_site"), F.lit(False))))
        .alias("blocked"))


def provisional_lots(costed: DataFrame, lots: DataFrame) -> DataFrame:
    """Where each unblocked shortfall goes: the newest matching negative sale lot, else a new lot.

    A match is a sale-opened lot (type 3) of the store and goods with nothing
    available, a negative quantity and equal vendor, contract and price.
    Shortfalls without one share one new lot per (store, goods, vendor,
    contract, price); the first in demand order opens it (kind 0), the rest
    add to it (kind 1). New ids follow the store's highest lot id.
    """
    short = costed.filter(F.col("provisional") & ~F.col("blocked"))
    key = ["store_no", "goods_id", "vendor_id", "contract_no", "price"]
    cand = (lots.withColumn("store_no", code("store_no")).withColumn("contract_no", code("contract_no"))
            .filter((F.col("move_type") == "3") & (F.col("available") == 0) & (F.col("lot_qty") < 0))
            .groupBy(*key).agg(F.max("lot_id").alias("_match"), F.max_by("tax", "lot_id").alias("_mtax")))
    on = None
    for c in key:
        e = short[c].eqNullSafe(cand[c])
        on = e if on is None else on & e
    x = short.join(cand, on, "left").select(short["*"], "_match", "_mtax")
    opened = x.filter(F.col("_match").isNull())
    first = dense_ids(opened.groupBy(*key).agg(F.min("demand_id").alias("_first")),
                      [F.col("_first"), F.col("store_no"), F.col("goods_id")], max_id(lots, "lot_id"), "_new")
    on2 = None
    for c in key:
        e = x[c].eqNullSafe(first[c])
        on2 = e if on2 is None else on2 & e
    y = x.join(first, on2, "left").select(x["*"], "_new", "_first")
    return y.select(
        "demand_id", "seq", F.coalesce("_match", "_new").alias("lot_id"),
        F.when(F.col("_match").isNull() & (F.col("demand_id") == F.col("_first")), F.lit(0))
        .otherwise(F.lit(1)).alias("kind"),
        F.coalesce(F.col("_mtax"), F.col("tax")).cast(TAX).alias("tax"))


def sale_slices(costed: DataFrame, provisional: DataFrame) -> DataFrame:
    """Costed slices with every shortfall placed on its provisional lot; blocked ones dropped."""
    p = provisional.select("demand_id", "seq", F.col("lot_id").alias("_pl"), F.col("kind").alias("_pk"),
                           F.col("tax").alias("_ptax"))
    x = costed.filter(~F.col("blocked")).join(p, ["demand_id", "seq"], "left")
    return x.withColumns({"lot_id": F.coalesce("lot_id", "_pl"),
                          "kind": F.when(F.col("provisional"), F.col("_pk")).otherwise(F.lit(1)),
                          "tax": F.coalesce("_ptax", "tax").cast(TAX)}).drop("_pl", "_pk", "_ptax")


MOVEMENT_COLUMNS = ["movement_id", "biz_date", "demand_id", "kind", "move_type", "store_no", "goods_id", "lot_id",
                    "vendor_id", "contract_no", "mode", "tax", "qty", "amount", "price", "price2",
                    "prov_vendor_id", "prov_contract_no", "prov_price", "prov_price2", "route", "bin_no",
                    "prov_bin_no", "created_at"]


def slice_movements(slices: DataFrame, day, as_of, move_type: str = "3", sign: int = -1) -> DataFrame:
    """One stock-signed movement per slice, still without an id."""
    return slices.select(
        F.lit(as_date(day)).alias("biz_date"), "demand_id", "seq", F.col("kind").cast("int").alias("kind"),
        F.lit(move_type).alias("move_type"), "store_no", "goods_id", "lot_id", "vendor_id", "contract_no", "mode",
        "tax", (F.col("qty") * sign).cast(QTY).alias("qty"), (F.col("amount") * sign).cast(MONEY).alias("amount"),
        "price", "price2", F.lit(None).cast("bigint").alias("prov_vendor_id"),
        F.lit(None).cast("string").alias("prov_contract_no"), F.lit(None).cast(UNIT_COST).alias("prov_price"),
        F.lit(None).cast(UNIT_COST).alias("prov_price2"), F.lit(None).cast("string").alias("route"), "bin_no",
        F.lit(None).cast("string").alias("prov_bin_no"), F.lit(as_of).cast("timestamp").alias("created_at"))


def movement_journal(slices: DataFrame, movements: DataFrame | None, day, as_of, move_type: str = "3",
                     sign: int = -1, partitions: int | None = None) -> DataFrame:
    """One stock-signed movement per slice, numbered after the journal's highest id."""
    start = max_id(movements, "movement_id") if movements is not None else F.lit(0)
    m = slice_movements(slices, day, as_of, move_type, sign)
    return dense_ids(m, [F.col("demand_id"), F.col("seq")], start, "movement_id", partitions).select(*MOVEMENT_COLUMNS)


COST_LINE_COLUMNS = ["receipt_id", "item", "sort", "biz_date", "goods_id", "qty", "sale_price", "amount", "discount",
                     "cost", "cost2", "vendor_id", "contract_no", "mode", "ratio", "tax", "clerk_no", "category_no",
                     "card_no", "memo"]


def sale_cost_lines(slices: DataFrame, lines_of_demand: DataFrame, cost_lines: DataFrame, day,
                    sign: int = 1) -> DataFrame:
    """One cost line per costed slice of POS demand, sorted after the line's existing ones.

    cost = r2(qty x unit cost); the second cost only for slices from real
    lots. ``sign`` -1 (returns) negates quantity, amount and costs, not the discount.
    """
    x = slices.join(lines_of_demand.drop("discount"), "demand_id", "inner")
    prev = cost_lines.groupBy("receipt_id", "item").agg(F.max("sort").alias("_prev"))
    x = x.join(prev, ["receipt_id", "item"], "left")
    w = Window.partitionBy("receipt_id", "item").orderBy("demand_id", "seq")
    x = x.withColumn("sort", (F.coalesce(F.col("_prev"), F.lit(0)) + F.row_number().over(w)).cast("int"))
    cost = r2(F.col("qty") * F.col("price"))
    cost2 = F.when(~F.col("provisional"), r2(F.col("qty") * F.coalesce(F.col("price2"), F.col("price"))))
    s = F.lit(sign)
    return x.select(
        "receipt_id", "item", "sort", F.lit(as_date(day)).alias("biz_date"), "goods_id",
        (s * F.col("qty")).cast(QTY).alias("qty"), "sale_price", (s * F.col("amount")).cast(MONEY).alias("amount"),
        F.col("discount").cast(MONEY).alias("discount"), (s * cost).cast(MONEY).alias("cost"),
        (s * cost2).cast(MONEY).alias("cost2"), "vendor_id", "contract_no", "mode",
        (F.col("ratio") * 100).cast(RATIO).alias("ratio"), "tax", "clerk_no",
        F.lit(None).cast("string").alias("category_no"), "card_no", F.lit(None).cast("string").alias("memo"))


def lot_deltas(slices: DataFrame, direction: int = -1) -> DataFrame:
    """Per lot: change of available (real lots) and of pending, quantity and amount (provisional ones)."""
    real = ~F.col("provisional")
    q = F.col("qty")
    return slices.groupBy("store_no", "lot_id").agg(
        F.sum(F.when(real, q * direction).otherwise(0)).cast(QTY).alias("d_available"),
        F.sum(F.when(~real, q).otherwise(0)).cast(QTY).alias("d_pending"),
        F.sum(F.when(~real, -q).otherwise(0)).cast(QTY).alias("d_lot_qty"),
        F.sum(F.when(~real, -r2(q * F.col("price"))).otherwise(0)).cast(MONEY).alias("d_amount"))


def new_lots(slices: DataFrame, day, move_type: str = "3") -> DataFrame:
    """Lots a run opens (the kind-0 slices), before the run's deltas are applied."""
    o = slices.filter(F.col("kind") == 0)
    return o.select("lot_id", "store_no", "goods_id", "vendor_id", "contract_no", "mode",
                    F.lit(move_type).alias("move_type"), F.lit(0).cast(QTY).alias("lot_qty"),
                    F.lit(0).cast(QTY).alias("available"), F.lit(0).cast(QTY).alias("locked"),
                    F.lit(0).cast(QTY).alias("pending"), "price", F.lit(None).cast(UNIT_COST).alias("price2"),
                    F.col("price").alias("pending_price"), F.lit(0).cast(MONEY).alias("amount"), "tax",
                    F.lit(None).cast(RATIO).alias("ratio"), F.lit(as_date(day)).alias("lot_date"),
                    F.lit(None).cast("date").alias("produce_date"), "bin_no",
                    F.lit(None).cast("string").alias("record_no"))


def return_lots(slices: DataFrame, day) -> DataFrame:
    """Customer-return lots a run opens, sized by all that was returned into them; the run's deltas make it available."""
    held = slices.groupBy("lot_id").agg(F.sum("qty").cast(QTY).alias("lot_qty"),
                                        F.sum(r2(F.col("qty") * F.col("price"))).cast(MONEY).alias("amount"))
    opened = new_lots(slices, day, move_type="10")
    return opened.drop("lot_qty", "amount").join(held, "lot_id").select(*opened.columns)


def lot_balances(lots: DataFrame, deltas: DataFrame, opened: DataFrame) -> DataFrame:
    """Lots after a run: the old lots and the newly opened ones, each plus its deltas."""
    base = lots.unionByName(opened.select(*lots.columns))
    d = deltas.groupBy("lot_id").agg(*[F.sum(c).alias(c) for c in ("d_available", "d_pending", "d_lot_qty",
                                                                     "d_amount")])
    x = base.join(d, "lot_id", "left").fillna(0, subset=["d_available", "d_pending", "d_lot_qty", "d_amount"])
    return x.withColumns({
        "available": (F.col("available") + F.col("d_available")).cast(QTY),
        "pending": (F.col("pending") + F.col("d_pending")).cast(QTY),
        "lot_qty": (F.col("lot_qty") + F.col("d_lot_qty")).cast(QTY),
        "amount": (F.col("amount") + F.col("d_amount")).cast(MONEY)}).select(*lots.columns)


LOG_COLUMNS = ["store_no", "lot_id", "serial", "goods_id", "vendor_id", "move_type", "qty", "price", "log_date",
               "direction", "record_no", "tax", "bin_no"]


def lot_audit_log(slices: DataFrame, lot_log: DataFrame, day, move_type: str = "3",
                  direction: int = -1) -> DataFrame:
    """One audit row per lot change, serial = the lot's last logged serial + its position in the run."""
    prev = lot_log.withColumn("store_no", code("store_no")).groupBy("store_no", "lot_id").agg(
        F.max("serial").alias("_prev"))
    x = slices.join(prev, ["store_no", "lot_id"], "left")
    w = Window.partitionBy("store_no", "lot_id").orderBy("demand_id", "seq")
    return x.select(
        "store_no", "lot_id", (F.coalesce(F.col("_prev"), F.lit(0)) + F.row_number().over(w)).cast("int")
        .alias("serial"), "goods_id", "vendor_id", F.lit(move_type).alias("move_type"),
        F.col("qty").cast(QTY).alias("qty"), "price", F.lit(as_date(day)).alias("log_date"),
        F.lit(direction).alias("direction"), F.concat_ws("-", F.lit("demand"), F.col("demand_id").cast("string"))
        .alias("record_no"), "tax", "bin_no")


def stock_account_refresh(lots_after: DataFrame, sold: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Stock quantity, value and average cost of the sold store and goods from lot balances.

    With ``accounts``, the stock accounts kept so far, only those change and none is opened.
    """
    bal = F.col("available") + F.col("locked") - F.col("pending")
    keys = sold.select("store_no", "goods_id").distinct()
    if accounts is not None:
        keys = keys.join(accounts.select(code("store_no").alias("store_no"), "goods_id"), ["store_no", "goods_id"], "left_semi")
    l = lots_after.withColumn("store_no", code("store_no")).join(keys, ["store_no", "goods_id"], "left_semi")
    g = l.groupBy("store_no", "goods_id").agg(
        F.sum(bal).cast(QTY).alias("qty"), F.sum(r2(bal * F.col("price"))).cast("decimal(16,2)").alias("amount"),
        F.sum(r2(div(r2(bal * F.col("price")), F.col("tax")))).cast("decimal(16,2)").alias("net_amount"))
    return g.withColumn("avg_cost", r4(div(F.col("amount"), F.col("qty"))))


def zero_qty_sales(demand: DataFrame, defaults: DataFrame) -> DataFrame:
    """Open sales with an amount but no quantity, costed at default terms: cost 0, or in agency
    mode the amount less the commission (a default price in (0, 1) is the ratio)."""
    d = (demand.filter((F.col("move_type") == "3") & (F.col("open_qty") == 0) & (F.col("open_amount") != 0)
                       & F.col("lot_id").isNull())
         .select("demand_id", code("store_no").alias("store_no"), "goods_id", "open_amount"))
    x = d.join(defaults, ["store_no", "goods_id"], "left")
    agency = (F.col("mode") == "6") & (F.col("price") > 0) & (F.col("price") < 1)
    cost = F.when(agency, r2(-F.col("open_amount") * (F.lit(1) - F.col("price")))).otherwise(F.lit(0))
    return x.select("demand_id", "store_no", "goods_id", (-F.col("open_amount")).cast(MONEY).alias("amount"),
                    "vendor_id", "contract_no", F.coalesce("mode", F.lit("1")).alias("mode"),
                    F.coalesce("tax", F.lit(1)).cast(TAX).alias("tax"), cost.cast(MONEY).alias("cost"))


# ---------------------------------------------------------------- returns

def cost_returns(demand: DataFrame, lots: DataFrame, defaults: DataFrame) -> DataFrame:
    """Customer returns, each put back whole into its key's restock lot, else into a new return lot.

    Returns of a (store, goods, bin) with no restock lot share one new
    type-10 lot at the default cost; the first in demand order opens it.
    """
    r = A.open_returns(demand)
    best = A.restock_lots(lots)
    on = None
    for c in ["store_no", "goods_id", "bin_no"]:
        e = r[c].eqNullSafe(best[c])
        on = e if on is None else on & e
    x = r.join(best, on, "left").select(r["*"], best["lot_id"].alias("_rl"), best["lot_price"].alias("_rp"))
    terms = lots.select("lot_id", F.col("vendor_id").alias("_v"), code("contract_no").alias("_c"),
                        F.col("mode").alias("_m"), F.col("tax").alias("_t"), F.col("price2").alias("_p2")
                        ).dropDuplicates(["lot_id"])
    x = x.join(terms, x._rl == terms.lot_id, "left").drop(terms.lot_id)
    dflt = defaults.select("store_no", "goods_id", F.col("price").alias("_dp"), F.col("tax").alias("_dt"),
                           F.col("vendor_id").alias("_dv"), F.col("contract_no").alias("_dc"),
                           F.col("mode").alias("_dm"))
    x = x.join(dflt, ["store_no", "goods_id"], "left")
    new = F.col("_rl").isNull()
    key = ["store_no", "goods_id", "bin_no"]
    first = dense_ids(x.filter(new).groupBy(*key).agg(F.min("demand_id").alias("_first")),
                      [F.col("_first")], max_id(lots, "lot_id"), "_new")
    on2 = None
    for c in key:
        e = x[c].eqNullSafe(first[c])
        on2 = e if on2 is None else on2 & e
    x = x.join(first, on2, "left").select(x["*"], "_new", "_first")
    return x.select(
        "demand_id", F.lit(1).alias("seq"), "store_no", "goods_id", "bin_no",
        F.coalesce("_rl", "_new").alias("lot_id"), F.col("open_qty").cast(QTY).alias("qty"),
        F.col("open_amount").cast(MONEY).alias("amount"), F.lit(None).cast(MONEY).alias("discount"),
        F.when(new, F.col("_dv")).otherwise(F.col("_v")).alias("vendor_id"),
        F.when(new, F.col("_dc")).otherwise(F.col("_c")).alias("contract_no"),
        F.when(new, F.coalesce("_dm", F.lit("1"))).otherwise(F.coalesce("_m", F.lit("1"))).alias("mode"),
        F.when(new, F.coalesce("_dt", F.lit(1))).otherwise(F.col("_t")).cast(TAX).alias("tax"),
        # An agency default is the vendor's commission, not a price.
        F.when(new & (F.col("_dm") == "6") & (F.col("_dp") < 1),
               r4(div(F.col("open_amount") * (F.lit(1) - F.col("_dp")), F.col("open_qty"))))
        .when(new, F.coalesce("_dp", F.lit(0))).otherwise(F.col("_rp")).cast(UNIT_COST).alias("price"),
        F.when(new, F.lit(None)).otherwise(F.col("_p2")).cast(UNIT_COST).alias("price2"),
        F.lit(None).cast("decimal(12,6)").alias("ratio"), F.lit(False).alias("provisional"),
        F.when(new & (F.col("demand_id") == F.col("_first")), F.lit(0)).otherwise(F.lit(1)).alias("kind"))


# ---------------------------------------------------------------- true-ups, assembly, bundles

def true_up_demand(demand: DataFrame) -> DataFrame:
    """Demand re-costing an earlier oversell: a sale naming its provisional lot, still open."""
    return (demand.filter((F.col("move_type") == "3") & F.col("lot_id").isNotNull() & (F.col("lot_id") != 1)
                          & (F.col("open_qty") < 0))
            .withColumns({"store_no": code("store_no"), "bin_no": code("bin_no"),
                          "need": (-F.col("open_qty")).cast(QTY)}))


def provisional_true_up(demand: DataFrame, lots: DataFrame, vendor_terms: DataFrame, contracts: DataFrame,
                        partitions: int | None = None) -> DataFrame:
    """Slices of true-up demand on real lots (kind 3), with the provisional terms beside the real ones.

    Real lots are drawn like a sale's; what they cannot cover stays pending on
    the provisional lot. An agency (mode 6) lot on the provisional contract
    keeps the provisional price.
    """
    d = true_up_demand(demand)
    slices = A.allocate_needs(d.select("demand_id", "store_no", "goods_id", "bin_no", "need"), lots, partitions)
    real = slices.filter(F.col("lot_id").isNotNull())
    old = lots.select(F.col("lot_id").alias("prov_lot_id"), F.col("vendor_id").alias("prov_vendor_id"),
                      code("contract_no").alias("prov_contract_no"), F.col("price").alias("prov_price"),
                      F.col("price2").alias("prov_price2"), code("bin_no").alias("prov_bin_no")
                      ).dropDuplicates(["prov_lot_id"])
    x = (real.join(d.select("demand_id", "store_no", "goods_id", F.col("lot_id").alias("prov_lot_id")), "demand_id")
         .join(old, "prov_lot_id", "left").join(_lot_terms(lots, vendor_terms, contracts), "lot_id", "left"))
    keep_old = (F.col("_lm") == "6") & F.col("_lc").eqNullSafe(F.col("prov_contract_no"))
    return x.select(
        "demand_id", "seq", "store_no", "goods_id", "lot_id", "prov_lot_id", "qty",
        F.col("_lv").alias("vendor_id"), F.col("_lc").alias("contract_no"), F.col("_lm").alias("mode"),
        F.col("_lt").cast(TAX).alias("tax"),
        F.when(keep_old, F.col("prov_price")).otherwise(F.col("_lp")).cast(UNIT_COST).alias("price"),
        F.col("_lp2").cast(UNIT_COST).alias("price2"), F.col("_lb").alias("bin_no"),
        "prov_vendor_id", "prov_contract_no", "prov_price", "prov_price2", "prov_bin_no")


def true_up_rows(slices: DataFrame, day, as_of) -> DataFrame:
    """Kind-3 sale movements of true-up slices, still without an id: real terms, with the provisional terms beside them."""
    return slices.select(
        F.lit(as_date(day)).alias("biz_date"), "demand_id", "seq", F.lit(3).alias("kind"), F.lit("3").alias("move_type"),
        "store_no", "goods_id", "lot_id", "vendor_id", "contract_no", "mode", "tax",
        (-F.col("qty")).cast(QTY).alias("qty"), F.lit(0).cast(MONEY).alias("amount"), "price", "price2",
        "prov_vendor_id", "prov_contract_no", "prov_price", "prov_price2", F.lit(None).cast("string").alias("route"),
        "bin_no", "prov_bin_no", F.lit(as_of).cast("timestamp").alias("created_at"))


def true_up_movements(slices: DataFrame, movements: DataFrame | None, day, as_of) -> DataFrame:
    """The movements of true-up slices, numbered after the journal's highest id."""
    start = max_id(movements, "movement_id") if movements is not None else F.lit(0)
    m = true_up_rows(slices, day, as_of)
    return dense_ids(m, [F.col("demand_id"), F.col("seq")], start, "movement_id").select(*MOVEMENT_COLUMNS)


def true_up_deltas(slices: DataFrame) -> DataFrame:
    """Real lots give up what they cover; provisional lots shrink by it (pending down, quantity up)."""
    real = slices.groupBy("store_no", "lot_id").agg(
        (-F.sum("qty")).cast(QTY).alias("d_available"), F.lit(0).cast(QTY).alias("d_pending"),
        F.lit(0).cast(QTY).alias("d_lot_qty"), F.lit(0).cast(MONEY).alias("d_amount"))
    prov = slices.groupBy("store_no", F.col("prov_lot_id").alias("lot_id")).agg(
        F.lit(0).cast(QTY).alias("d_available"), (-F.sum("qty")).cast(QTY).alias("d_pending"),
        F.sum("qty").cast(QTY).alias("d_lot_qty"), F.sum(r2(F.col("qty") * F.col("prov_price"))).cast(MONEY)
        .alias("d_amount"))
    return real.unionByName(prov)


def assembly_requests(demand: DataFrame, lots: DataFrame, goods_parts: DataFrame,
                      partitions: int | None = None) -> DataFrame:
    """Open sale demand of assembled goods beyond their stock: (demand_id, store_no, goods_id, make_qty)."""
    made = (goods_parts.filter((F.col("part_kind") == "assembly") & (F.col("tag") == 0))
            .select("goods_id").distinct())
    d = (demand.filter((F.col("move_type") == "3") & F.col("lot_id").isNull() & (F.col("open_qty") < 0))
         .join(made, "goods_id", "left_semi").withColumn("store_no", code("store_no"))
         .withColumn("need", (-F.col("open_qty")).cast(QTY)))
    run = prefix_sums(d.select("demand_id", "store_no", "goods_id", "need"), ["store_no", "goods_id"],
                      [F.col("demand_id")], {"running": F.col("need")}, partitions)
    stock = (lots.filter(F.col("available") > 0).withColumn("store_no", code("store_no"))
             .groupBy("store_no", "goods_id").agg(F.sum("available").alias("stock")))
    x = run.join(stock, ["store_no", "goods_id"], "left")
    make = F.least(F.col("need"), F.greatest(F.lit(0), F.col("running") - F.coalesce(F.col("stock"), F.lit(0))))
    return x.select("demand_id", "store_no", "goods_id", make.cast(QTY).alias("make_qty")).filter(
        F.col("make_qty") > 0)


def bom_assemble(requests: DataFrame, goods_parts: DataFrame, lots: DataFrame, defaults: DataFrame, day,
                 partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(component slices, assembled lots): one level of assembly before selling.

    Each request needs make x part qty of every live component; components
    are drawn from their lots like a sale, and a new lot of the assembled
    goods holds make_qty at the components' total cost per unit. Component
    need the lots cannot cover is returned as a slice without a lot, at the default cost.
    """
    parts = (goods_parts.filter((F.col("part_kind") == "assembly") & (F.col("tag") == 0))
             .select("goods_id", F.col("part_id").alias("component_id"), F.col("part_qty").cast(QTY).alias("part_qty"))
             .dropDuplicates(["goods_id", "component_id"]))
    needs = requests.join(parts, "goods_id", "inner").select(
        "store_no", F.col("component_id").alias("goods_id"), F.lit(None).cast("string").alias("bin_no"),
        (F.col("make_qty") * F.col("part_qty")).cast(QTY).alias("need"), F.col("demand_id").alias("request_id"))
    # Numbered from 1: demand ids may be as large as the type, so a need's id can't be made from its demand's.
    needs = dense_ids(needs, [F.col("request_id"), F.col("goods_id")], 0, "demand_id", partitions)
    slices = A.allocate_needs(needs.drop("request_id"), lots, partitions)
    price = lots.select("lot_id", F.col("price").alias("_lp")).dropDuplicates(["lot_id"])
    # An agency default is a commission ratio, not a price.
    usual = defaults.filter(F.coalesce(F.col("mode") != "6", F.lit(True))).select(
        F.col("store_no").alias("_s"), F.col("goods_id").alias("component_id"), F.col("price").alias("_dp"))
    of = needs.select("demand_id", "request_id", F.col("store_no").alias("_s"), F.col("goods_id").alias("component_id"))
    s = (slices.join(of, "demand_id").join(price, "lot_id", "left").join(usual, ["_s", "component_id"], "left")
         .withColumn("cost", F.coalesce(r2(F.col("qty") * F.coalesce("_lp", "_dp")), F.lit(0).cast(MONEY))))
    total = s.groupBy("request_id").agg(F.sum("cost").alias("_cost"))
    made = requests.join(total, requests.demand_id == total.request_id, "left")
    lots_out = dense_ids(made, [F.col("demand_id")], max_id(lots, "lot_id"), "lot_id", partitions).select(
        "lot_id", "store_no", "goods_id", F.col("demand_id").alias("request_id"),
        F.lit("5").alias("move_type"), F.col("make_qty").alias("lot_qty"), F.col("make_qty").alias("available"),
        r4(div(F.coalesce(F.col("_cost"), F.lit(0)), F.col("make_qty"))).alias("price"),
        F.coalesce(F.col("_cost"), F.lit(0)).cast(MONEY).alias("amount"), F.lit(as_date(day)).alias("lot_date"))
    return s.select("request_id", "component_id", "seq", "lot_id", "qty", "cost"), lots_out


def bundle_cost_rollup(cost_lines: DataFrame) -> DataFrame:
    """The cost of each sold bundle on its marker line: the sum of its components' cost lines
    (the other lines of the same receipt item)."""
    marker = (F.col("sort") == 0) & (F.col("mode") == "5")
    parts = cost_lines.filter(~marker).groupBy("receipt_id", "item").agg(
        F.sum("cost").cast(MONEY).alias("cost"), F.sum(F.coalesce("cost2", "cost")).cast(MONEY).alias("cost2"),
        F.count(F.lit(1)).alias("component_lines"))
    m = cost_lines.filter(marker).select("receipt_id", "item", "sort").dropDuplicates(["receipt_id", "item", "sort"])
    return m.join(parts, ["receipt_id", "item"], "left").select(
        "receipt_id", "item", "sort", F.coalesce("cost", F.lit(0).cast(MONEY)).alias("cost"),
        F.coalesce("cost2", F.lit(0).cast(MONEY)).alias("cost2"),
        F.coalesce("component_lines", F.lit(0)).alias("component_lines"))
