"""Daily close of distribution centres (DCs), by bin, and its consolidation with the stores.

The DC ledger key is the store key plus the bin, and it carries no
financial amounts. Postings follow their own rules (DC sales are type 14 as
well as 3, shipments are type 24 of any sign, stock moves between bins), and
receipts from and returns to the DC run opposite to the stores' so that, once
consolidated with slot 2 of types 04 and 05 negated, DC and store flows
offset. Entries, flows and balances share the store close's machinery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.codes import ROUTE_DC_TRANSFER, SALES_RETURN_DOC, code
from lotbook.functions.money import MONEY, QTY, net, value
from lotbook.operators import close as C
from lotbook.operators import ledger as L

DK = L.DC_KEY
DC_FLOW = {"in1": ("04", "06", "07", "08"), "in2": ("05",), "out1": ("05",), "out2": ("04", "06"), "sold": ("02",)}
DC_MOVE_COLUMNS = C.MOVE_COLUMNS + ["bin_no"]
DC_ENTRY_KEY = ["biz_date", *DK, "entry_type", "sale_price"]
DC_LEDGER_COLUMNS = ["biz_date", *DK, "entry_type", "category_no", "mode", "sale_price",
                     "qty1", "amount1", "net1", "qty2", "amount2", "net2"]
OVERRIDES = ("contract_no", "vendor_id", "bin_no")


def entry(entry_type: str, slot: int, fields: dict, contract: Column | None = None, vendor: Column | None = None,
          bin_no: Column | None = None) -> Column:
    e = C.entry(entry_type, slot, {k: v for k, v in fields.items() if not k.startswith("fin")}, contract, vendor)
    return e.withField("bin_no", F.col("bin_no") if bin_no is None else bin_no)


def _type(*types: str) -> Column:
    return F.col("move_type").isin(*types)


def prepare_movements(movements: DataFrame, stores: DataFrame, days: Column,
                      recovered: DataFrame | None = None) -> DataFrame:
    """Movements of live DCs on the selected days, codes trimmed; type-14 sales take their
    recovered unit cost where ``recovered`` (movement_id, price) gives one."""
    m = L.trim_movement_codes(movements.filter(days)).join(L.dc_sites(stores), "store_no", "left_semi")
    if recovered is not None:
        r = recovered.select("movement_id", F.col("price").alias("_rec"))
        m = m.join(r, "movement_id", "left").withColumn("price", F.coalesce("_rec", "price")).drop("_rec")
    return m


def customer_return_demand(demand: DataFrame, transfer_docs: DataFrame) -> DataFrame:
    """Demand whose paper is a sales-return transfer document of its DC, with its wholesale order."""
    docs = (transfer_docs.filter(F.col("doc_type") == SALES_RETURN_DOC)
            .select(code("to_store_no").alias("store_no"), "paper_no", "order_no")
            .groupBy("store_no", "paper_no").agg(F.min("order_no").alias("order_no")))
    d = demand.select("demand_id", code("store_no").alias("store_no"), "paper_no")
    return d.join(docs, ["store_no", "paper_no"])


def with_values(moves: DataFrame) -> DataFrame:
    """V(q) at the real price and at the provisional one, computed once per row."""
    tax = F.col("tax")
    m = moves.withColumns({"_va": value(F.col("qty"), F.col("price")),
                           "_pa": value(F.col("qty"), F.col("prov_price")),
                           "_aa": value(F.abs(F.col("qty")), F.col("price"))})
    return m.withColumns({"_vn": net(F.col("_va"), tax), "_pn": net(F.col("_pa"), tax),
                          "_an": net(F.col("_aa"), tax)})


def _v(prefix: str, sign: int = 1, qty: Column | None = None) -> dict:
    a, n = F.col(f"_{prefix}a"), F.col(f"_{prefix}n")
    q = F.col("qty") if qty is None else qty
    if sign < 0:
        return {"qty": -q, "amount": -a, "net": -n}
    return {"qty": q, "amount": a, "net": n}


def posting_rules(customer_return: Column) -> list[tuple[Column, Column]]:
    """(predicate, entry) pairs over one DC movement row."""
    q, amt = F.col("qty"), F.col("amount")
    kind_lt2 = F.col("kind") < 2
    route = F.coalesce(F.col("route"), F.lit(""))
    sign = F.when(_type("3"), F.lit(-1)).otherwise(F.lit(1))
    prov = {"contract": F.col("prov_contract_no"), "vendor": F.col("prov_vendor_id"),
            "bin_no": F.coalesce(F.col("prov_bin_no"), F.col("bin_no"))}
    sale = _type("3", "14") & kind_lt2
    transfer_in = _type("4") & kind_lt2 & ~customer_return
    return [
        # 02 sales: type 3 negated, type 14 as is; both slots carry the quantity.
        (sale, entry("02", 1, {"qty": sign * q, "amount": sign * amt, "net": net(sign * amt, F.col("tax"))})),
        (sale, entry("02", 2, {"qty": sign * q, "amount": sign * F.col("_va"), "net": sign * F.col("_vn")})),
        # 04 receipts (1, 2, 12) and shipments (24 of any kind by size, 13 reversed).
        (_type("1", "2", "12") & kind_lt2, entry("04", 1, _v("v"))),
        (_type("24"), entry("04", 2, _v("a", qty=F.abs(q)))),
        (_type("13") & kind_lt2, entry("04", 2, _v("v", -1))),
        # 05 vendor returns and store returns in; 06 transfers in and out.
        (_type("6") & kind_lt2, entry("05", 1, _v("v", -1))),
        (transfer_in & (route != ROUTE_DC_TRANSFER), entry("05", 2, _v("v"))),
        (transfer_in & (route == ROUTE_DC_TRANSFER), entry("06", 1, _v("v"))),
        (_type("7") & kind_lt2, entry("06", 2, _v("v", -1))),
        # 07 losses and gains; a true-up reverses its provisional side at the provisional bin.
        (_type("5", "8") & (kind_lt2 | (F.col("kind") == 3)), entry("07", 1, _v("v"))),
        (_type("5", "8") & (F.col("kind") == 3), entry("07", 1, _v("p", -1), **prov)),
        # 08 moves between bins.
        (_type("21", "23"), entry("08", 1, _v("v"))),
    ]


def movement_entries(moves: DataFrame, demand: DataFrame, transfer_docs: DataFrame) -> DataFrame:
    """Folded DC entries of prepared movements (all types but the memo entries)."""
    cr = customer_return_demand(demand, transfer_docs).select("demand_id", F.lit(True).alias("_cr"))
    m = with_values(moves).join(cr, "demand_id", "left")
    rules = posting_rules(F.coalesce(F.col("_cr"), F.lit(False)))
    e = C.expand(m, rules, DC_MOVE_COLUMNS, OVERRIDES).withColumn("sale_price", F.lit(None).cast(MONEY))
    return C.fold(e, DC_ENTRY_KEY)


def customer_return_entries(moves: DataFrame, demand: DataFrame, transfer_docs: DataFrame,
                            wholesale_lines: DataFrame) -> DataFrame:
    """Customer returns to a DC (type 4 on a sales-return document): negated into sales (02) and
    into customer returns (22). Revenue is r2(qty x deal price) of the goods on the wholesale
    order; an order's whole revenue lands on each of its movements."""
    cr = customer_return_demand(demand, transfer_docs)
    w = (wholesale_lines.select(code("store_no").alias("store_no"), "order_no", "goods_id",
                                F.round(F.col("qty") * F.col("deal_price"), 2).alias("_rev"))
         .groupBy("store_no", "order_no", "goods_id").agg(F.sum("_rev").cast(MONEY).alias("_rev")))
    m = (with_values(moves.filter(_type("4") & (F.col("kind") < 2)))
         .join(cr.select("demand_id", "order_no"), "demand_id", "inner")
         .join(w, ["store_no", "order_no", "goods_id"], "left"))
    rev = F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY)
    neg = {"qty": -F.col("qty"), "amount": -rev, "net": -net(rev, F.col("tax"))}
    cost = _v("v", -1)
    rules = [(F.lit(True), entry("02", 1, neg)), (F.lit(True), entry("02", 2, cost)),
             (F.lit(True), entry("22", 1, neg)), (F.lit(True), entry("22", 2, cost))]
    e = C.expand(m, rules, DC_MOVE_COLUMNS, OVERRIDES).withColumn("sale_price", F.lit(None).cast(MONEY))
    return C.fold(e, DC_ENTRY_KEY)


def reason_entries(moves: DataFrame, demand: DataFrame, adjustment_docs: DataFrame) -> DataFrame:
    """DC memo entries for overages and losses: receipt correction (72.2) and stocktake (71.1, 71.2)."""
    m = moves.filter(_type("5", "8") & (F.col("kind") < 2))
    d = demand.select("demand_id", F.col("move_type").alias("_dt"), F.col("paper_no").alias("_paper")).dropDuplicates(
        ["demand_id"])
    docs = (adjustment_docs.select(code("store_no").alias("store_no"), F.col("paper_no").alias("_paper"),
                                   F.col("adjust_type").alias("_adj")).dropDuplicates(["store_no", "_paper"]))
    x = with_values(m.join(d, "demand_id", "left").join(docs, ["store_no", "_paper"], "left"))
    adj = F.col("_dt").isin("5", "8")
    rules = [(F.col("_dt") == "12", entry("72", 2, _v("v"))),
             (adj & F.col("_adj").isin(1, 2), entry("71", 1, _v("v"))),
             (adj & F.col("_adj").isin(3, 6), entry("71", 2, _v("v")))]
    exclusive, earlier = [], F.lit(False)
    for cond, e in rules:
        c = F.coalesce(cond, F.lit(False))
        exclusive.append((~earlier & c, e))
        earlier = earlier | c
    e = C.expand(x, exclusive, DC_MOVE_COLUMNS, OVERRIDES).withColumn("sale_price", F.lit(None).cast(MONEY))
    return C.fold(e, DC_ENTRY_KEY)


def dc_stock(lots: DataFrame, stores: DataFrame) -> DataFrame:
    """Stock of live DCs per key and bin at lot cost (no contract backfill, no financial cost)."""
    s = L.stock_valuation(lots, stores, None, site="dc")
    return s.withColumn("fin_amount", F.lit(0).cast(MONEY))


def close_range(t, first, last, closing: str = "auto") -> DataFrame:
    """DC ledger entries (before attributes) of every day in [first, last], by bin; opened from the
    published ``dc_ledger`` of the day before when the folder holds it (see the store close)."""
    first, last = L.as_date(first), L.as_date(last)
    prior = C.prior_closing(t.dc_ledger, first, DK) if t.has("dc_ledger") else None
    days = F.col("biz_date") <= F.lit(last)
    if prior is not None:
        days = days & (F.col("biz_date") >= F.lit(first))
    recovered = L.dc_cost_recovery(t.movements, t.lots, t.stores, last)
    moves = prepare_movements(t.movements, t.stores, days, recovered)
    docs = t.get("transfer_docs")
    returned = customer_return_entries(moves, t.demand, docs, t.get("wholesale_lines"))
    ent = movement_entries(moves, t.demand, docs).unionByName(returned).checkpoint()
    flows = C.day_flows(ent, DK, DC_FLOW)
    if prior is not None:
        flows = flows.unionByName(prior.select(*flows.columns))
    balances = C.opening_and_rollforward(flows, first, last, key=DK)
    if closing == "auto":
        later = (L.trim_movement_codes(t.movements.filter(F.col("biz_date") > F.lit(last)))
                 .join(L.dc_sites(t.stores), "store_no", "left_semi").limit(1).count())
        closing = "rollforward" if later else "reconcile"
    if closing == "reconcile":
        last_day = F.col("biz_date") == F.lit(last)
        is_opening = (F.col("entry_type") == "01") & (F.col("qty2") == 0) & (F.col("amount2") == 0)
        balances = balances.filter(~last_day | is_opening).unionByName(C.reconcile_closing(
            balances, flows, dc_stock(t.lots, t.stores), last, key=DK,
            match=["store_no", "contract_no", "goods_id", "tax", "bin_no"]))
    day_moves = moves.filter(F.col("biz_date") >= F.lit(first))
    parts = [ent.filter((F.col("biz_date") >= F.lit(first)) & (F.col("biz_date") <= F.lit(last))), balances,
             reason_entries(day_moves, t.demand, t.get("adjustment_docs"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dc_ledger(entries: DataFrame, goods: DataFrame, contracts: DataFrame) -> DataFrame:
    """The DC ledger: category, contract mode and the goods' price (else 1), summed by bin."""
    g = goods.select("goods_id", code("category_no").alias("category_no"),
                     F.col("sale_price").alias("_gp")).dropDuplicates(["goods_id"])
    c = contracts.select(code("contract_no").alias("contract_no"), F.col("mode").alias("_cm")).dropDuplicates(
        ["contract_no"])
    x = entries.join(g, "goods_id", "left").join(c, "contract_no", "left")
    x = x.withColumns({"mode": F.coalesce("_cm", "mode"),
                       "sale_price": F.coalesce("_gp", F.lit(1)).cast(MONEY)})
    key = ["biz_date", *DK, "entry_type", "category_no", "mode", "sale_price"]
    out = x.groupBy(*key).agg(*[F.sum(c).cast(QTY if c.startswith("qty") else MONEY).alias(c)
                                for c in ("qty1", "amount1", "net1", "qty2", "amount2", "net2")])
    return out.select(*DC_LEDGER_COLUMNS)


def consolidate(dc: DataFrame) -> DataFrame:
    """The DC ledger summed over bins in the shared ledger's shape; slot 2 of types 04 and 05
    is negated so DC shipments and store deliveries offset."""
    flip = F.when(F.col("entry_type").isin("04", "05"), F.lit(-1)).otherwise(F.lit(1))
    key = ["biz_date", *L.STORE_KEY, "entry_type", "category_no", "mode", "sale_price"]
    x = dc.withColumns({c: F.col(c) * flip for c in ("qty2", "amount2", "net2")})
    zero = F.lit(0).cast(MONEY)
    out = x.groupBy(*key).agg(*[F.sum(c).cast(QTY if c.startswith("qty") else MONEY).alias(c)
                                for c in ("qty1", "amount1", "net1", "qty2", "amount2", "net2")])
    return out.select(*key[:7], "category_no", "mode", "sale_price", F.lit(None).cast("string").alias("promo_type"),
                      "qty1", "amount1", "net1", zero.alias("fin_amount1"), zero.alias("fin_net1"),
                      "qty2", "amount2", "net2", zero.alias("fin_amount2"), zero.alias("fin_net2"))
