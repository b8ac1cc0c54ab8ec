"""Postings of the daily ledgers of stores and distribution centres.

A ledger key ``K`` is (store, contract, goods, vendor, tax factor); DCs add
the bin. For a movement quantity ``x`` at unit cost ``p`` the books post
``V(x, p)`` = (sum x, sum r2(x p), sum r2(r2(x p) / tax)): each row is rounded
before summing, so the ledger reconciles to the cent with the journal.

Every posting is a conditional sum over one day's movements, so a group of
postings is one scan and one shuffle on ``K`` (partial aggregation runs
map-side); the day's movements are read through a pruned date filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.codes import DC_STORE_TYPE, STORE_CLOSED, bit_set, code
from lotbook.functions.money import MONEY, QTY, TAX, net, r2, value

STORE_KEY = ["store_no", "contract_no", "goods_id", "vendor_id", "tax"]
DC_KEY = STORE_KEY + ["bin_no"]


def as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def dc_sites(stores: DataFrame, live_only: bool = True) -> DataFrame:
    s = stores.select(code("store_no").alias("store_no"), "store_type", "tag").filter(
        F.col("store_type") == DC_STORE_TYPE)
    if live_only:
        s = s.filter(~bit_set("tag", STORE_CLOSED))
    return s.select("store_no").distinct()


def trim_movement_codes(movements: DataFrame) -> DataFrame:
    return movements.withColumns({c: code(c) for c in
                                  ("store_no", "contract_no", "prov_contract_no", "bin_no",
                                   "prov_bin_no")})


def day_movements(movements: DataFrame, day) -> DataFrame:
    return trim_movement_codes(movements.filter(F.col("biz_date") == F.lit(as_date(day))))


def store_movements(movements: DataFrame, stores: DataFrame, day) -> DataFrame:
    """The day's movements at stores that are not DCs (unknown stores count as stores)."""
    return day_movements(movements, day).join(
        dc_sites(stores, live_only=False), "store_no", "left_anti")


def dc_movements(movements: DataFrame, stores: DataFrame, day) -> DataFrame:
    """The day's movements at live (not closed) DCs."""
    return day_movements(movements, day).join(dc_sites(stores), "store_no", "left_semi")


def scan_business_day(movements: DataFrame, stores: DataFrame, day) -> DataFrame:
    """Label each of the day's movements 'store' or 'dc'; closed DCs' movements drop out."""
    dcs = stores.select(code("store_no").alias("store_no"), "store_type", "tag").filter(
        F.col("store_type") == DC_STORE_TYPE).dropDuplicates(["store_no"])
    m = day_movements(movements, day).join(dcs, "store_no", "left")
    site = (F.when(F.col("store_type").isNull(), F.lit("store"))
            .when(~bit_set("tag", STORE_CLOSED), F.lit("dc")))
    return m.withColumn("site_class", site).filter(F.col("site_class").isNotNull()).drop(
        "store_type", "tag")


def group_mode() -> Column:
    return F.min(F.coalesce(F.col("mode"), F.lit("1"))).alias("mode")


def _sum_or_zero(c: Column, dtype) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


class Side:
    """One posting: rows matching ``when`` post V(x, p) under the column prefix ``name``."""

    def __init__(self, name: str, when: Column, x: Column, price: Column | None = None,
                 with_qty: bool = True):
        self.name, self.when, self.x = name, when, x
        self.price = F.col("price") if price is None else price
        self.with_qty = with_qty

    def aggs(self) -> list[Column]:
        x = F.when(self.when, self.x)
        val = F.when(self.when, value(self.x, self.price))
        out = []
        if self.with_qty:
            out.append(_sum_or_zero(x, QTY).alias(f"{self.name}_qty"))
        out.append(_sum_or_zero(val, MONEY).alias(f"{self.name}_amount"))
        out.append(_sum_or_zero(F.when(self.when, net(value(self.x, self.price), F.col("tax"))),
                                MONEY).alias(f"{self.name}_net"))
        return out


def post(rows: DataFrame, key: list[str], sides: list[Side], extra: list[Column] = ()) -> DataFrame:
    """One row per key with any input row: the group's mode and every side's V sums."""
    aggs = [group_mode()]
    for s in sides:
        aggs.extend(s.aggs())
    aggs.extend(extra)
    return rows.groupBy(*key).agg(*aggs)


def _kind_lt2() -> Column:
    return F.col("kind") < 2


def _type(*types: str) -> Column:
    return F.col("move_type").isin(*types)


def provisional_legs(rows: DataFrame, key: list[str]) -> DataFrame:
    """Kind-3 rows also post a reversal at the provisional side of the key."""
    real = rows.withColumn("_leg", F.lit("real"))
    prov = (rows.filter(F.col("kind") == 3)
            .withColumn("contract_no", F.col("prov_contract_no"))
            .withColumn("vendor_id", F.col("prov_vendor_id"))
            .withColumn("price", F.col("prov_price"))
            .withColumn("price2", F.col("prov_price2"))
            .withColumn("qty", (-F.col("qty")).cast(QTY))
            .withColumn("amount", (-F.col("amount")).cast(MONEY))
            .withColumn("_leg", F.lit("prov")))
    if "bin_no" in key:
        prov = prov.withColumn("bin_no", F.coalesce(F.col("prov_bin_no"), F.col("bin_no")))
    return real.unionByName(prov)


# ---------------------------------------------------------------- store postings

def sale_multiplier() -> Column:
    """Stock sign of a sale for costing; an agency sale of no quantity counts once."""
    return F.when((F.col("qty") == 0) & (F.col("mode") == "6"), F.lit(1).cast(QTY)).otherwise(-F.col("qty"))


def ledger_sales(moves: DataFrame) -> DataFrame:
    """Sales (types 3, 10) and their cost, with the financial cost from the second price."""
    rows = moves.filter(_type("3", "10") & _kind_lt2())
    m = sale_multiplier()
    fin_price = F.coalesce(F.col("price2"), F.col("price"))
    return rows.groupBy(*STORE_KEY).agg(
        group_mode(),
        _sum_or_zero(-F.col("qty"), QTY).alias("sale_qty"),
        _sum_or_zero(-F.col("amount"), MONEY).alias("sale_amount"),
        _sum_or_zero(net(-F.col("amount"), F.col("tax")), MONEY).alias("sale_net"),
        _sum_or_zero(value(m, F.col("price")), MONEY).alias("cost_amount"),
        _sum_or_zero(net(value(m, F.col("price")), F.col("tax")), MONEY).alias("cost_net"),
        _sum_or_zero(value(m, fin_price), MONEY).alias("fin_cost_amount"),
        _sum_or_zero(net(value(m, fin_price), F.col("tax")), MONEY).alias("fin_cost_net"))


def ledger_receipts(moves: DataFrame) -> DataFrame:
    """Purchases (type 2) and DC deliveries (type 2 on route 6) at real cost."""
    rows = moves.filter(_type("2") & _kind_lt2())
    dc = F.coalesce(F.col("route") == "6", F.lit(False))
    return post(rows, STORE_KEY, [Side("purchase", ~dc, F.col("qty")),
                                  Side("delivery", dc, F.col("qty"))])


def ledger_returns(moves: DataFrame) -> DataFrame:
    """Returns to vendors (type 6) and to the DC (type 7 on route 2)."""
    rows = moves.filter((_type("6") | (_type("7") & (F.col("route") == "2"))) & _kind_lt2())
    return post(rows, STORE_KEY, [Side("vendor_return", _type("6"), -F.col("qty")),
                                  Side("dc_return", _type("7"), -F.col("qty"))])


def ledger_transfers(moves: DataFrame) -> DataFrame:
    """Transfers in (type 4) and out (type 7 off the return-to-DC route)."""
    out_cond = _type("7") & F.coalesce(F.col("route") != "2", F.lit(True))
    rows = moves.filter((_type("4") | out_cond) & _kind_lt2())
    return post(rows, STORE_KEY, [Side("in", _type("4"), F.col("qty")),
                                  Side("out", out_cond, -F.col("qty"))])


def ledger_adjustments(moves: DataFrame) -> DataFrame:
    """Overages and losses (types 5, 8); a true-up also reverses its provisional side."""
    rows = moves.filter(_type("5", "8") & ((F.col("kind") < 2) | (F.col("kind") == 3)))
    legs = provisional_legs(rows, STORE_KEY)
    return post(legs, STORE_KEY, [Side("adj", F.lit(True), F.col("qty"))])


def promo_rows(moves: DataFrame) -> DataFrame:
    return moves.filter(_type("3") & (F.col("kind") == 3) & (F.col("demand_id") == 0)
                        & (F.col("lot_id") == 0) & (F.col("amount") == 0) & (F.col("prov_price") == 0))


def ledger_promo_margin(moves: DataFrame) -> DataFrame:
    """Promotion margin: -1 rows post loss and commission, +1 rows commission only."""
    rows = promo_rows(moves)
    a = value(-F.col("qty"), F.col("price"))
    n = net(a, F.col("tax"))
    loss = F.col("qty") == -1
    promo = (F.col("qty") == -1) | (F.col("qty") == 1)
    return rows.groupBy(*STORE_KEY).agg(
        group_mode(),
        _sum_or_zero(F.when(loss, a), MONEY).alias("loss_amount"),
        _sum_or_zero(F.when(loss, n), MONEY).alias("loss_net"),
        _sum_or_zero(F.when(promo, a), MONEY).alias("promo_amount"),
        _sum_or_zero(F.when(promo, n), MONEY).alias("promo_net"))


def true_up_legs(moves: DataFrame) -> DataFrame:
    """Sale true-ups (type 3, kind 3): reverse at provisional terms, post at the real ones.

    Agency (mode 6) true-ups on an unchanged contract keep the old price and
    post nothing, unless the demand id is -1. Promotion rows are not true-ups.
    """
    rows = moves.filter(_type("3") & (F.col("kind") == 3)).join(
        promo_rows(moves).select("movement_id"), "movement_id", "left_anti")
    same_agency = ((F.col("mode") == "6") & (F.col("contract_no") == F.col("prov_contract_no"))
                   & (F.col("demand_id") != -1))
    rows = rows.filter(~F.coalesce(same_agency, F.lit(False)))
    return provisional_legs(rows, STORE_KEY)


def ledger_sales_true_up(moves: DataFrame) -> DataFrame:
    """Sales true-up entries (03) per key; groups netting to zero without vendor are dropped."""
    legs = true_up_legs(moves)
    m = -F.col("qty")
    fin_price = F.coalesce(F.col("price2"), F.col("price"))
    out = legs.groupBy(*STORE_KEY).agg(
        group_mode(),
        _sum_or_zero(m, QTY).alias("sale_qty"),
        _sum_or_zero(-F.col("amount"), MONEY).alias("sale_amount"),
        _sum_or_zero(net(-F.col("amount"), F.col("tax")), MONEY).alias("sale_net"),
        _sum_or_zero(value(m, F.col("price")), MONEY).alias("cost_amount"),
        _sum_or_zero(net(value(m, F.col("price")), F.col("tax")), MONEY).alias("cost_net"),
        _sum_or_zero(value(m, fin_price), MONEY).alias("fin_cost_amount"),
        _sum_or_zero(net(value(m, fin_price), F.col("tax")), MONEY).alias("fin_cost_net"))
    w = Window.partitionBy("store_no", "contract_no", "goods_id", "tax")
    zero = ((F.sum("sale_amount").over(w) == 0) & (F.sum("cost_amount").over(w) == 0)
            & (F.sum("fin_cost_amount").over(w) == 0))
    return out.withColumn("_nets_zero", zero).filter(~F.col("_nets_zero")).drop("_nets_zero")


def delivery_reclassify(movements: DataFrame, demand: DataFrame) -> DataFrame:
    """Store receipts (type 2) whose demand is a receipt correction on lot 1 are DC deliveries."""
    d = demand.select("demand_id", F.col("move_type").alias("_dt"), F.col("lot_id").alias("_dl"))
    m = movements.filter(_type("2")).join(d.dropDuplicates(["demand_id"]), "demand_id", "left")
    hit = F.coalesce((F.col("_dt") == "12") & (F.col("_dl") == 1), F.lit(False))
    return m.withColumn("route", F.when(hit, F.lit("6")).otherwise(F.col("route"))).drop("_dt", "_dl")


def lot_tax_sync(lots: DataFrame, vendor_terms: DataFrame, day, as_of) -> DataFrame:
    """Lots take the vendor's current tax factor when the close runs on the day or before 06:00 next."""
    d = as_date(day)
    as_of = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    applies = as_of.date() == d or (as_of.date() == d + dt.timedelta(days=1) and as_of.hour < 6)
    if not applies:
        return lots
    vt = (vendor_terms.select(code("store_no").alias("_s"), F.col("goods_id").alias("_g"),
                              F.col("vendor_id").alias("_v"), F.col("tax").alias("_tax"))
          .dropDuplicates(["_s", "_g", "_v"]))
    x = lots.join(vt, (code(lots.store_no) == vt._s) & (lots.goods_id == vt._g)
                  & (lots.vendor_id == vt._v), "left")
    return x.withColumn("tax", F.coalesce(F.col("_tax"), F.col("tax")).cast(TAX)).drop(
        "_s", "_g", "_v", "_tax")


def lot_balance() -> Column:
    return F.col("available") + F.col("locked") - F.col("pending")


def fill_lot_contract(lots: DataFrame, vendor_terms: DataFrame) -> DataFrame:
    """Null or blank lot contracts take the contract of the lot's supply terms."""
    vt = (vendor_terms.select(code("store_no").alias("_s"), F.col("goods_id").alias("_g"),
                              F.col("vendor_id").alias("_v"), code("contract_no").alias("_vc"))
          .dropDuplicates(["_s", "_g", "_v"]))
    x = lots.join(vt, (lots.store_no == vt._s) & (lots.goods_id == vt._g)
                  & (lots.vendor_id == vt._v), "left")
    blank = F.col("contract_no").isNull() | (F.col("contract_no") == "")
    return x.withColumn("contract_no", F.when(blank, F.col("_vc")).otherwise(F.col("contract_no"))).drop(
        "_s", "_g", "_v", "_vc")


def stock_valuation(lots: DataFrame, stores: DataFrame, vendor_terms: DataFrame,
                    site: str = "store", key: list[str] | None = None) -> DataFrame:
    """Stock held in lots per ledger key: balance, value at lot cost and net of the total."""
    key = key or (STORE_KEY if site == "store" else DC_KEY)
    lots = lots.withColumns({c: code(c) for c in ("store_no", "contract_no", "bin_no")})
    if site == "store":
        lots = lots.join(dc_sites(stores, live_only=False), "store_no", "left_anti")
    else:
        lots = lots.join(dc_sites(stores), "store_no", "left_semi")
    lots = lots.filter(lot_balance() != 0)
    if site == "store":
        lots = fill_lot_contract(lots, vendor_terms)
    bal = lot_balance()
    out = lots.groupBy(*key).agg(F.sum(bal).cast(QTY).alias("qty"),
                                 F.sum(value(bal, F.col("price"))).cast(MONEY).alias("amount"))
    return out.withColumn("net", net(F.col("amount"), F.col("tax")))


def receipt_counts(receipts: DataFrame, lines: DataFrame, day) -> DataFrame:
    """Distinct (POS, serial) receipts per store and goods among the day's completed sales."""
    from lotbook.operators.intake import distinct_lines, distinct_receipts
    r = distinct_receipts(receipts, (F.col("processed_date") == F.lit(as_date(day))) & (F.col("trade_type") == 0)
        & (F.col("trade_status") == 2)).select("receipt_id", code("store_no").alias("store_no"),
                                               "pos_no", "serial")
    x = distinct_lines(lines).select("receipt_id", "goods_id").join(r, "receipt_id", "inner")
    return x.groupBy("store_no", "goods_id").agg(
        F.countDistinct("pos_no", "serial").alias("receipt_count"))


def not_marker() -> Column:
    return ~((F.col("sort") == 0) & (F.col("mode") == "5"))


def ledger_group_sales(cost_lines: DataFrame, receipts: DataFrame, day) -> DataFrame:
    """Group-purchase sales per key and sale price, till and back office apart."""
    from lotbook.operators.intake import distinct_receipts
    r = distinct_receipts(receipts, (F.col("trade_type") == 0) & (F.col("trade_status") == 2) & bit_set("tag", 2)).select(
        "receipt_id", code("store_no").alias("store_no"), code("pos_no").alias("pos_no"))
    cl = (cost_lines.filter((F.col("biz_date") == F.lit(as_date(day))) & not_marker())
          .drop("store_no").withColumn("contract_no", code("contract_no")))
    x = cl.join(r, "receipt_id", "inner")
    back = F.col("pos_no") == "999"

    def side(name, cond):
        return [_sum_or_zero(F.when(cond, F.col("qty")), QTY).alias(f"{name}_qty"),
                _sum_or_zero(F.when(cond, F.col("amount")), MONEY).alias(f"{name}_amount"),
                _sum_or_zero(F.when(cond, net(F.col("amount"), F.col("tax"))), MONEY).alias(f"{name}_net")]

    return x.groupBy(*STORE_KEY, "sale_price").agg(*side("pos", ~back), *side("back", back))


def concession_repair(cost_lines: DataFrame, receipts: DataFrame, vendor_terms: DataFrame,
                      day) -> DataFrame:
    """The day's concession cost lines without a ratio, re-costed at the nominal commission."""
    from lotbook.operators.intake import commission_cost, distinct_receipts
    r = distinct_receipts(receipts).select("receipt_id", code("store_no").alias("store_no"))
    cl = cost_lines.filter((F.col("biz_date") == F.lit(as_date(day))) & F.col("mode").isin("2", "3")
                           & F.col("ratio").isNull()).join(r, "receipt_id", "left")
    vt = (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id",
                              "nominal_pct").dropDuplicates(["store_no", "goods_id", "vendor_id"]))
    x = cl.join(vt, ["store_no", "goods_id", "vendor_id"], "left")
    return x.select("receipt_id", "item", "sort", F.col("nominal_pct").alias("ratio"),
                    commission_cost(F.col("amount"), F.col("nominal_pct")).alias("cost"))


def drop_concession_movements(moves: DataFrame) -> DataFrame:
    """The day's mode-2 movements are replaced by concession postings from cost lines."""
    return moves.filter(F.coalesce(F.col("mode") != "2", F.lit(True)))


# ---------------------------------------------------------------- DC postings

def dc_sales(moves: DataFrame) -> DataFrame:
    """DC sales: type 3 negated, type 14 as is; cost at real price, both slots the quantity."""
    rows = moves.filter(_type("3", "14") & _kind_lt2())
    s = F.when(_type("3"), F.lit(-1)).otherwise(F.lit(1))
    sq = s * F.col("qty")
    return rows.groupBy(*DC_KEY).agg(
        group_mode(),
        _sum_or_zero(sq, QTY).alias("sale_qty"),
        _sum_or_zero(s * F.col("amount"), MONEY).alias("sale_amount"),
        _sum_or_zero(net(s * F.col("amount"), F.col("tax")), MONEY).alias("sale_net"),
        _sum_or_zero(sq, QTY).alias("cost_qty"),
        _sum_or_zero(value(sq, F.col("price")), MONEY).alias("cost_amount"),
        _sum_or_zero(net(value(sq, F.col("price")), F.col("tax")), MONEY).alias("cost_net"))


def dc_receipts_shipments(moves: DataFrame) -> DataFrame:
    """DC receipts (1, 2, 12) and shipments (24 of any kind by size, 13 reversed)."""
    rows = moves.filter((_type("1", "2", "12", "13") & _kind_lt2()) | _type("24"))
    return post(rows, DC_KEY, [
        Side("receipt", _type("1", "2", "12"), F.col("qty")),
        Side("ship", _type("24", "13"), F.when(_type("24"), F.abs(F.col("qty"))).otherwise(-F.col("qty")))])


def dc_bin_moves(moves: DataFrame) -> DataFrame:
    """DC bin-to-bin moves (21, 23) of any kind."""
    return post(moves.filter(_type("21", "23")), DC_KEY, [Side("move", F.lit(True), F.col("qty"))])


def _created() -> Column:
    """Creation time for picking the latest movement; a missing time counts as oldest."""
    return F.coalesce(F.col("created_at"), F.lit(dt.datetime(1, 1, 1)).cast("timestamp"))


def dc_cost_recovery(movements: DataFrame, lots: DataFrame, stores: DataFrame, day) -> DataFrame:
    """Unit cost of the day's DC sales (type 14 with an amount) recovered from the lot or its movements.

    The lot's price comes first; else the latest movement of that lot on the
    day that brought stock in (types 1, 2, 13, 4, 5); else the latest of the
    three months before (types 1, 2, 13, 7, 5); else the sale keeps its price.
    """
    d = as_date(day)
    sales = dc_movements(movements, stores, d).filter(_type("14") & (F.col("amount") != 0)).select(
        "movement_id", "lot_id", F.col("price").alias("_own"))
    lot_price = lots.select("lot_id", F.col("price").alias("_lot")).filter(
        F.col("_lot").isNotNull()).dropDuplicates(["lot_id"])
    latest = F.struct(_created(), F.col("movement_id"))
    ids = sales.select("lot_id").distinct()
    m = movements.select("movement_id", "lot_id", "biz_date", "move_type", "price", "created_at").join(
        ids, "lot_id", "left_semi")
    same_day = m.filter((F.col("biz_date") == F.lit(d)) & _type("1", "2", "13", "4", "5")).select(
        "lot_id", F.col("movement_id").alias("_mid"), "price", "created_at")
    hist = (m.filter((F.col("biz_date") >= F.add_months(F.lit(d), -3)) & (F.col("biz_date") < F.lit(d))
                     & _type("1", "2", "13", "7", "5"))
            .groupBy("lot_id").agg(F.max_by("price", latest).alias("_hist")))
    x = sales.join(same_day, "lot_id", "left").filter(
        F.col("_mid").isNull() | (F.col("_mid") != F.col("movement_id")))
    today = x.groupBy("movement_id").agg(
        F.max_by("price", F.struct(_created(), F.col("_mid"))).alias("_today"))
    out = (sales.join(lot_price, "lot_id", "left").join(today, "movement_id", "left")
           .join(hist, "lot_id", "left"))
    return out.select("movement_id", F.coalesce("_lot", "_today", "_hist", "_own").alias("price"))
