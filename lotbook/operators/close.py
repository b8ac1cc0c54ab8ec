"""Daily close of stores: every posting as ledger entries, then opening, closing and attributes.

A ledger entry is (day, key ``K``, entry type) with two slots of (quantity,
amount, net amount, financial amount, financial net); the entry type says what
each slot means (02 = sales and cost of sales, 04 = purchases and DC
deliveries, 07 = losses or gains and the system adjustment, ...).

Postings are a table of rules. Each rule is a predicate on a movement row and
the entry it posts, so one pass over a day's movements expands every row into
its entries (``inline`` of an array of structs) and one aggregation on the
ledger key folds them: a single scan and a single shuffle however many rules
there are, with partial aggregation before the shuffle.

Openings come from the previous day's closing. When the previous ledger is
not at hand, the closing of every earlier day is the running sum of the
day flows (in minus out) since the journal began, which is what closing
each day in order yields under roll-forward; :func:`close_range` computes
that for a whole range of days with one window per key over its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.codes import (REBATE_POSTED, ROUTE_DC_DELIVERY, ROUTE_RETURN_REPRICING, ROUTE_RETURN_TO_DC,
                                     ROUTE_SPLIT_CHILD, ROUTE_SPLIT_PARENT, bit_set, code)
from lotbook.functions.money import MONEY, QTY, TAX, div, net, r2, value
from lotbook.operators import ledger as L

K = L.STORE_KEY
SLOT = ["qty", "amount", "net", "fin_amount", "fin_net"]
AMOUNTS = [f"{f}{s}" for s in (1, 2) for f in SLOT]
ENTRY_KEY = ["biz_date", *K, "entry_type", "sale_price"]
LEDGER_COLUMNS = ["biz_date", *K, "entry_type", "category_no", "mode", "sale_price", "promo_type", *AMOUNTS]
DEFAULT_SALE_PRICE = "1.01"
DISCOUNTED_PROMO = "17"


def _zero(dtype=MONEY) -> Column:
    return F.lit(0).cast(dtype)


def V(x: Column, price: Column, fin_price: Column | None = None, tax: Column | None = None) -> dict:
    """V(x, p): quantity x, its value r2(x p) and net r2(r2(x p) / tax), and the same at the second cost."""
    tax = F.col("tax") if tax is None else tax
    a = value(x, price)
    out = {"qty": x, "amount": a, "net": net(a, tax)}
    if fin_price is not None:
        fa = value(x, fin_price)
        out.update(fin_amount=fa, fin_net=net(fa, tax))
    return out


def entry(entry_type: str, slot: int, fields: dict, contract: Column | None = None,
          vendor: Column | None = None) -> Column:
    """One entry as a struct; fields not given are zero."""
    cols = [F.lit(entry_type).alias("entry_type"), F.lit(slot).alias("slot"),
            (F.col("contract_no") if contract is None else contract).alias("contract_no"),
            (F.col("vendor_id") if vendor is None else vendor).cast("bigint").alias("vendor_id")]
    for f in SLOT:
        dtype = QTY if f == "qty" else MONEY
        given = fields.get(f)
        c = _zero(dtype) if given is None else F.coalesce(given, _zero(dtype))
        cols.append(c.cast(dtype).alias(f))
    return F.struct(*cols)


def _type(*types: str) -> Column:
    return F.col("move_type").isin(*types)


def _fin_price() -> Column:
    return F.coalesce(F.col("price2"), F.col("price"))


def _prov_fin_price() -> Column:
    return F.coalesce(F.col("prov_price2"), F.col("prov_price"))


def _is_promo() -> Column:
    return (_type("3") & (F.col("kind") == 3) & (F.col("demand_id") == 0) & (F.col("lot_id") == 0)
            & (F.col("amount") == 0) & (F.col("prov_price") == 0))


def with_values(moves: DataFrame) -> DataFrame:
    """Each movement's values, computed once: V(q) at the real and the provisional terms,
    the cost of a sale, and the net of its revenue. V(-q) is -V(q): rounding is symmetric."""
    q, tax = F.col("qty"), F.col("tax")
    cols = {}
    for prefix, x, price, fin in (("v", q, F.col("price"), _fin_price()),
                                  ("p", q, F.col("prov_price"), _prov_fin_price()),
                                  ("s", L.sale_multiplier(), F.col("price"), _fin_price())):
        a, fa = value(x, price), value(x, fin)
        cols.update({f"_{prefix}a": a, f"_{prefix}fa": fa})
    m = moves.withColumns(cols)
    return m.withColumns({
        "_vn": net(F.col("_va"), tax), "_vfn": net(F.col("_vfa"), tax),
        "_pn": net(F.col("_pa"), tax), "_pfn": net(F.col("_pfa"), tax),
        "_sn": net(F.col("_sa"), tax), "_sfn": net(F.col("_sfa"), tax),
        "_rn": net(F.col("amount"), tax)})


def _v(prefix: str, sign: int = 1, qty: bool = True, fin: bool = True) -> dict:
    def c(name):
        col = F.col(f"_{prefix}{name}")
        return -col if sign < 0 else col
    out = {"amount": c("a"), "net": c("n")}
    if qty:
        out["qty"] = F.col("qty") if sign > 0 else -F.col("qty")
    if fin:
        out.update(fin_amount=c("fa"), fin_net=c("fn"))
    return out


def posting_rules() -> list[tuple[Column, Column]]:
    """(predicate, entry) pairs over one store movement row (see :func:`with_values`)."""
    q, amt = F.col("qty"), F.col("amount")
    kind_lt2 = F.col("kind") < 2
    route = F.coalesce(F.col("route"), F.lit(""))
    promo = F.coalesce(_is_promo(), F.lit(False))
    same_agency = F.coalesce((F.col("mode") == "6") & (F.col("contract_no") == F.col("prov_contract_no"))
                             & (F.col("demand_id") != -1), F.lit(False))
    true_up = _type("3") & (F.col("kind") == 3) & ~promo & ~same_agency
    prov = {"contract": F.col("prov_contract_no"), "vendor": F.col("prov_vendor_id")}
    revenue = {"qty": -q, "amount": -amt, "net": -F.col("_rn")}
    return [
        # 02 sales: revenue in slot 1, cost of sales (count of receipts stamped later) in slot 2.
        (_type("3", "10") & kind_lt2, entry("02", 1, revenue)),
        (_type("3", "10") & kind_lt2, entry("02", 2, _v("s", qty=False))),
        # 03 sales true-up: post at the real terms, reverse at the provisional ones.
        (true_up, entry("03", 1, revenue)),
        (true_up, entry("03", 2, _v("v", -1, qty=False))),
        (true_up, entry("03", 1, {"qty": q, "amount": amt, "net": F.col("_rn")}, **prov)),
        (true_up, entry("03", 2, _v("p", qty=False), **prov)),
        # 04 purchases, DC deliveries.
        (_type("2") & kind_lt2 & (route != ROUTE_DC_DELIVERY), entry("04", 1, _v("v"))),
        (_type("2") & kind_lt2 & (route == ROUTE_DC_DELIVERY), entry("04", 2, _v("v"))),
        # 05 vendor returns, returns to the DC; 06 transfers in and out.
        (_type("6") & kind_lt2, entry("05", 1, _v("v", -1))),
        (_type("7") & kind_lt2 & (route == ROUTE_RETURN_TO_DC), entry("05", 2, _v("v", -1))),
        (_type("4") & kind_lt2, entry("06", 1, _v("v"))),
        (_type("7") & kind_lt2 & (route != ROUTE_RETURN_TO_DC), entry("06", 2, _v("v", -1))),
        # 07 losses and gains; a true-up also reverses its provisional side.
        (_type("5", "8") & (kind_lt2 | (F.col("kind") == 3)), entry("07", 1, _v("v"))),
        (_type("5", "8") & (F.col("kind") == 3), entry("07", 1, _v("p", -1), **prov)),
        # Promotion margin: -1 rows post a loss and the commission, +1 rows the commission only.
        (promo & (q == -1), entry("07", 1, _v("v", -1, qty=False, fin=False))),
        (promo & q.isin(-1, 1), entry("74", 2, _v("v", -1, qty=False, fin=False))),
    ]


def expand(rows: DataFrame, rules: list[tuple[Column, Column]], keep: list[str],
           overrides: tuple[str, ...] = ("contract_no", "vendor_id")) -> DataFrame:
    """Each row's entries under the rules it matches, one output row per entry.

    ``overrides`` are the key columns an entry carries itself (a true-up
    posts at the provisional contract and vendor); they replace the row's.
    """
    arr = F.array(*[F.when(F.coalesce(c, F.lit(False)), e) for c, e in rules])
    x = rows.select(*keep, F.explode(arr).alias("_e")).filter(F.col("_e").isNotNull())
    return x.select(*[c for c in keep if c not in overrides], "_e.*")


def fold(entries: DataFrame, key: list[str] = ENTRY_KEY) -> DataFrame:
    """Sum entries per key and type, slot by slot; the group's mode is the least one given."""
    aggs = [L.group_mode()]
    for s in (1, 2):
        for f in SLOT:
            dtype = QTY if f == "qty" else MONEY
            aggs.append(F.coalesce(F.sum(F.when(F.col("slot") == s, F.col(f))), _zero(dtype)).cast(dtype)
                        .alias(f"{f}{s}"))
    return entries.groupBy(*key).agg(*aggs)


def drop_netting_true_ups(folded: DataFrame) -> DataFrame:
    """Remove 03 groups (the key without vendor) whose sales, cost and financial cost all net to 0."""
    w = Window.partitionBy("biz_date", "store_no", "contract_no", "goods_id", "tax")
    is03 = F.col("entry_type") == "03"

    def total(c):
        return F.sum(F.when(is03, F.col(c))).over(w)

    zero = (total("amount1") == 0) & (total("amount2") == 0) & (total("fin_amount2") == 0)
    return (folded.withColumn("_nets_zero", is03 & zero).filter(~F.col("_nets_zero"))
            .drop("_nets_zero"))


def prepare_movements(movements: DataFrame, demand: DataFrame, stores: DataFrame,
                      days: Column) -> DataFrame:
    """Store movements of the selected days: codes trimmed, DC-delivery reversals re-routed,
    concession (mode 2) movements left to the cost lines."""
    m = L.trim_movement_codes(movements.filter(days)).join(
        L.dc_sites(stores, live_only=False), "store_no", "left_anti")
    d = (demand.select("demand_id", F.col("move_type").alias("_dt"), F.col("lot_id").alias("_dl"))
         .dropDuplicates(["demand_id"]))
    m = m.join(d, "demand_id", "left")
    reversal = F.coalesce(_type("2") & (F.col("_dt") == "12") & (F.col("_dl") == 1), F.lit(False))
    m = m.withColumn("route", F.when(reversal, F.lit(ROUTE_DC_DELIVERY)).otherwise(F.col("route")))
    return L.drop_concession_movements(m).drop("_dt", "_dl")


MOVE_COLUMNS = ["biz_date", "store_no", "contract_no", "goods_id", "vendor_id", "tax", "mode"]


def movement_entries(moves: DataFrame) -> DataFrame:
    """Folded entries of the stock postings (types 02 to 07 and 74) of prepared movements."""
    e = expand(with_values(moves), posting_rules(), MOVE_COLUMNS).withColumn(
        "sale_price", F.lit(None).cast(MONEY))
    return drop_netting_true_ups(fold(e))


def reason_entries(moves: DataFrame, demand: DataFrame, adjustment_docs: DataFrame) -> DataFrame:
    """Memo entries explaining overages and losses (types 5, 8) by reason; first match wins."""
    m = moves.filter(_type("5", "8") & (F.col("kind") < 2))
    d = demand.select("demand_id", F.col("move_type").alias("_dt"), code("contract_no").alias("_dc"),
                      F.col("paper_no").alias("_paper")).dropDuplicates(["demand_id"])
    docs = (adjustment_docs.select(code("store_no").alias("store_no"), F.col("paper_no").alias("_paper"),
                                   F.col("adjust_type").alias("_adj")).dropDuplicates(["store_no", "_paper"]))
    x = m.join(d, "demand_id", "left").join(docs, ["store_no", "_paper"], "left")
    route = F.coalesce(F.col("route"), F.lit(""))
    adj_demand = F.col("_dt").isin("5", "8")
    has_contract = F.coalesce(F.col("_dc") != "", F.lit(False))
    x = with_values(x)
    v = _v("v", fin=False)
    rules = [
        (route.isin(ROUTE_SPLIT_PARENT, ROUTE_SPLIT_CHILD), entry("73", 2, v)),
        (adj_demand & has_contract, entry("73", 1, v)),
        (F.col("_dt") == "15", entry("72", 1, v)),
        (F.col("_dt") == "12", entry("72", 2, v)),
        (route == ROUTE_RETURN_REPRICING, entry("74", 1, v)),
        (adj_demand & F.col("_adj").isin(1, 2), entry("71", 1, v)),
        (adj_demand & F.col("_adj").isin(3, 6), entry("71", 2, v)),
    ]
    # First match wins: each rule also requires that no earlier one matched.
    exclusive, earlier = [], F.lit(False)
    for cond, e in rules:
        c = F.coalesce(cond, F.lit(False))
        exclusive.append((~earlier & c, e))
        earlier = earlier | c
    e = expand(x, exclusive, MOVE_COLUMNS).withColumn("sale_price", F.lit(None).cast(MONEY))
    return fold(e)


def concession_entries(cost_lines: DataFrame, receipts: DataFrame, settlements: DataFrame,
                       vendor_terms: DataFrame, day, last=None) -> DataFrame:
    """Concession and counter sales of receipts processed on ``day`` (or on each day to ``last``).

    Lines without a commission ratio are costed anew at the vendor's nominal
    commission. Sums mode 2 and 3 cost lines per day, key and mode. Where a store, vendor
    and goods has exactly one such group that day, the vendor settlements of
    that contract give the cost. Posts sales (02) and an equal purchase (04.1)
    so stock nets to zero; nets are rounded after summing and financial
    amounts are zero.
    """
    from lotbook.operators.intake import commission_cost, distinct_receipts
    first = L.as_date(day)
    last = L.as_date(last) if last is not None else first
    r = distinct_receipts(receipts, _in_range(F.col("processed_date"), first, last)).select(
        "receipt_id", code("store_no").alias("store_no"), F.col("processed_date").alias("biz_date"))
    cl = (cost_lines.filter(F.col("mode").isin("2", "3")).drop("store_no", "biz_date")
          .withColumn("contract_no", code("contract_no")).join(r, "receipt_id", "inner"))
    vt = (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id", "nominal_pct")
          .dropDuplicates(["store_no", "goods_id", "vendor_id"]))
    repaired = F.when(F.col("ratio").isNull(), commission_cost(F.col("amount"), F.col("nominal_pct")))
    cl = cl.join(vt, ["store_no", "goods_id", "vendor_id"], "left").withColumn("cost", F.coalesce(repaired, "cost"))
    g = cl.groupBy("biz_date", *K, "mode").agg(F.sum("qty").cast(QTY).alias("qty"),
                                               F.sum("amount").cast(MONEY).alias("amount"),
                                               F.sum("cost").cast(MONEY).alias("cost"))
    s = (settlements.filter(_in_range(F.col("biz_date"), first, last))
         .select("biz_date", code("store_no").alias("store_no"), code("contract_no").alias("contract_no"),
                 "vendor_id", "goods_id", "cost")
         .groupBy("biz_date", "store_no", "contract_no", "vendor_id", "goods_id").agg(F.sum("cost").alias("_settled")))
    groups = Window.partitionBy("biz_date", "store_no", "vendor_id", "goods_id")
    g = g.withColumn("_n", F.count(F.lit(1)).over(groups)).join(
        s, ["biz_date", "store_no", "contract_no", "vendor_id", "goods_id"], "left")
    cost = F.when((F.col("_n") == 1) & F.col("_settled").isNotNull(), F.col("_settled")).otherwise(F.col("cost"))
    g = g.withColumn("cost", cost.cast(MONEY))
    rules = [
        (F.lit(True), entry("02", 1, {"qty": F.col("qty"), "amount": F.col("amount"),
                                      "net": net(F.col("amount"), F.col("tax"))})),
        (F.lit(True), entry("02", 2, {"amount": F.col("cost"), "net": net(F.col("cost"), F.col("tax"))})),
        (F.lit(True), entry("04", 1, {"qty": F.col("qty"), "amount": F.col("cost"),
                                      "net": net(F.col("cost"), F.col("tax"))})),
    ]
    return fold(expand(g, rules, MOVE_COLUMNS).withColumn("sale_price", F.lit(None).cast(MONEY)))


def group_sale_entries(cost_lines: DataFrame, receipts: DataFrame, day, last=None) -> DataFrame:
    """Group-purchase sales (21) of ``day`` (or of each day to ``last``): till sales in slot 1,
    back-office sales in slot 2, by sale price; bundle markers are left out."""
    from lotbook.operators.intake import distinct_receipts
    first = L.as_date(day)
    last = L.as_date(last) if last is not None else first
    r = distinct_receipts(receipts, (F.col("trade_type") == 0) & (F.col("trade_status") == 2)
                          & bit_set("tag", 2)).select("receipt_id", code("store_no").alias("store_no"),
                                                      code("pos_no").alias("pos_no"))
    cl = (cost_lines.filter(_in_range(F.col("biz_date"), first, last) & L.not_marker())
          .drop("store_no").withColumn("contract_no", code("contract_no")).join(r, "receipt_id", "inner"))
    back = F.col("pos_no") == "999"
    cl = cl.withColumns({"_net": net(F.col("amount"), F.col("tax")), "mode": F.lit(None).cast("string")})
    rules = [(~back, entry("21", 1, {"qty": F.col("qty"), "amount": F.col("amount"), "net": F.col("_net")})),
             (back, entry("21", 2, {"qty": F.col("qty"), "amount": F.col("amount"), "net": F.col("_net")}))]
    return fold(expand(cl, rules, MOVE_COLUMNS + ["sale_price"]).withColumn(
        "sale_price", F.col("sale_price").cast(MONEY)))


def due_rebates(rebates: DataFrame, day, last=None) -> DataFrame:
    """Unposted rebates that the closes of a range of days take in, with the day (``biz_date``) that each posts on.

    A close takes rebates updated in the ten days before it, or later; over a range, the first close that can.
    """
    first = L.as_date(day)
    last = L.as_date(last) if last is not None else first
    upd = F.to_date("updated_at")
    post = F.least(F.greatest(upd, F.lit(first)), F.lit(last))
    return rebates.filter(~bit_set("tag", REBATE_POSTED) & (upd >= F.date_sub(F.lit(first), 10))).withColumn("biz_date", post)


def not_posted_elsewhere(rebates: DataFrame, log: DataFrame, day, last=None) -> DataFrame:
    """Rebates without those that the log (``biz_date, rebate_id``) has on other days: each is posted by one close,
    and a close that runs again takes its own ones again."""
    first = L.as_date(day)
    last = L.as_date(last) if last is not None else first
    return rebates.join(log.filter(~_in_range(F.col("biz_date"), first, last)).select("rebate_id"), "rebate_id", "left_anti")


def flagged_rebates(rebates: DataFrame, log: DataFrame) -> DataFrame:
    """The rebates with the posted flag set on those that the log names."""
    posted = log.select("rebate_id", F.lit(REBATE_POSTED).alias("_flag")).distinct()
    return rebates.join(posted, "rebate_id", "left").withColumn(
        "tag", F.col("tag").bitwiseOR(F.coalesce("_flag", F.lit(0))).cast("int")).select(*rebates.columns)


def rebate_sums(rebates: DataFrame, goods: DataFrame, contracts: DataFrame, store_goods: DataFrame,
                day, last=None) -> DataFrame:
    """Unposted promotion rebates, negated and summed per paper and key, at the goods' sales tax.

    A close posts the rebates updated in the ten days before it (or later);
    over a range of days each posts on the first close that takes it. Rebates
    of unknown goods are left out; without a sales tax, tax and net are null.
    """
    r = due_rebates(rebates, day, last)
    r = r.select("biz_date", code("paper_no").alias("paper_no"), code("store_no").alias("store_no"),
                 "goods_id", "vendor_id", code("contract_no").alias("contract_no"), "qty", "fee")
    g = goods.select("goods_id", "sale_tax_pct", F.col("sale_price").alias("_gp")).dropDuplicates(["goods_id"])
    c = contracts.select(code("contract_no").alias("contract_no"), "mode").dropDuplicates(["contract_no"])
    sg = store_goods.select(code("store_no").alias("store_no"), "goods_id",
                            F.col("sale_price").alias("_sp")).dropDuplicates(["store_no", "goods_id"])
    x = (r.groupBy("biz_date", "paper_no", "store_no", "goods_id", "vendor_id", "contract_no")
         .agg((-F.sum("qty")).cast(QTY).alias("qty"), (-F.sum("fee")).cast(MONEY).alias("amount"))
         .join(g, "goods_id").join(c, "contract_no", "left").join(sg, ["store_no", "goods_id"], "left"))
    x = x.withColumns({"tax": (F.lit(1) + F.col("sale_tax_pct") / 100).cast(TAX),
                       "mode": F.coalesce("mode", F.lit("1")), "sale_price": F.coalesce("_sp", "_gp").cast(MONEY)})
    return x.select("biz_date", "paper_no", "store_no", "goods_id", "vendor_id", "contract_no", "qty", "amount",
                    net(F.col("amount"), F.col("tax")).alias("net"), "tax", "mode", "sale_price")


def rebate_entries(sums: DataFrame) -> DataFrame:
    """Summed rebates (:func:`rebate_sums`) as ledger entries 31.1."""
    rules = [(F.lit(True), entry("31", 1, {c: F.col(c) for c in ("qty", "amount", "net")}))]
    return fold(expand(sums, rules, MOVE_COLUMNS + ["sale_price"]))


# ---------------------------------------------------------------- opening and closing

# Which entry types move stock in and out, by slot. Sales ("sold") take the
# quantity from slot 1 and the amounts from slot 2.
STORE_FLOW = {"in1": ("04", "06", "07"), "in2": ("04",), "out1": ("05",), "out2": ("05", "06"),
              "sold": ("02", "03")}


def day_flows(entries: DataFrame, key: list[str] = K, sides: dict = STORE_FLOW) -> DataFrame:
    """Per day and key: in minus out of quantity, amount and financial amount.

    Stores: in = 04.1 + 04.2 + 06.1 + 07.1; out = 05.1 + 05.2 + 06.2 and sales
    and true-ups (02, 03), whose quantity is in slot 1 and amounts in slot 2.
    """
    t = F.col("entry_type")

    def field(f):
        slot1_in = F.when(t.isin(*sides["in1"]), F.col(f"{f}1")).otherwise(0)
        slot2_in = F.when(t.isin(*sides["in2"]), F.col(f"{f}2")).otherwise(0)
        slot1_out = F.when(t.isin(*sides["out1"]), F.col(f"{f}1")).otherwise(0)
        slot2_out = F.when(t.isin(*sides["out2"]), F.col(f"{f}2")).otherwise(0)
        sold = F.when(t.isin(*sides["sold"]), F.col(f"{f}1" if f == "qty" else f"{f}2")).otherwise(0)
        return slot1_in + slot2_in - slot1_out - slot2_out - sold

    types = set().union(*sides.values())
    flow = entries.filter(t.isin(*sorted(types)))
    return flow.groupBy("biz_date", *key).agg(
        F.sum(field("qty")).cast(QTY).alias("d_qty"), F.sum(field("amount")).cast("decimal(18,2)").alias("d_amount"),
        F.sum(field("net")).cast("decimal(18,2)").alias("d_net"),
        F.sum(field("fin_amount")).cast("decimal(18,2)").alias("d_fin_amount"),
        F.sum(field("fin_net")).cast("decimal(18,2)").alias("d_fin_net"),
        L.group_mode())


def _balance_entry(df: DataFrame, entry_type: str, slot: int, qty, amount, net_, fin_amount, fin_net,
                   key: list[str] = K) -> DataFrame:
    vals = {"qty": qty, "amount": amount, "net": net_, "fin_amount": fin_amount, "fin_net": fin_net}
    cols = []
    for s in (1, 2):
        for f in SLOT:
            dtype = QTY if f == "qty" else MONEY
            c = vals[f] if s == slot else _zero(dtype)
            cols.append(c.cast(dtype).alias(f"{f}{s}"))
    return df.select("biz_date", *key, F.lit(entry_type).alias("entry_type"), F.lit(None).cast(MONEY).alias(
        "sale_price"), "mode", *cols)


def opening_and_rollforward(flows: DataFrame, first_day, last_day, key: list[str] = K) -> DataFrame:
    """Opening (01.1), closing (01.2) and system adjustment (07.2) of every key and day in range.

    The closing quantity, amount and financial amount of a day is the sum of
    the flows of all days up to it; nets are reset to r2(amount / tax) and
    the gap to the net that flows carried goes to 07.2. A day's opening is
    the previous day's closing. Keys appear on every day from their first
    flow on, not only on days with a flow.
    """
    first, last = L.as_date(first_day), L.as_date(last_day)
    f = flows.filter(F.col("biz_date") <= F.lit(last))
    if first == last:
        return _balances(_one_day(f, first, key), key)
    # Flows before the range only matter through their totals: fold them into one row per key.
    before = (f.filter(F.col("biz_date") < F.lit(first)).groupBy(*key)
              .agg(*[F.sum(c).alias(c) for c in ("d_qty", "d_amount", "d_net", "d_fin_amount", "d_fin_net")],
                   L.group_mode())
              .withColumn("biz_date", F.lit(first - dt.timedelta(days=1))))
    inside = f.filter(F.col("biz_date") >= F.lit(first))
    # Every key carries on to every later day of the range, from its first flow on.
    seen = (before.select(*key, "mode", "biz_date").unionByName(inside.select(*key, "mode", "biz_date"))
            .groupBy(*key).agg(F.min("mode").alias("mode"), F.min("biz_date").alias("_from")))
    grid = seen.select(*key, "mode", F.explode(F.sequence(F.greatest(F.col("_from"), F.lit(first)),
                                                        F.lit(last))).alias("biz_date"))
    ins = inside.drop("mode").select(*[F.col(c).alias(f"_i_{c}") if c in ["biz_date", *key] else F.col(c)
                                       for c in inside.drop("mode").columns])
    on = None
    for c in ["biz_date", *key]:
        e = F.col(c).eqNullSafe(F.col(f"_i_{c}"))
        on = e if on is None else on & e
    g = grid.join(ins, on, "left").drop(*[f"_i_{c}" for c in ["biz_date", *key]])
    g = g.unionByName(before, allowMissingColumns=True)
    g = g.fillna(0, subset=["d_qty", "d_amount", "d_net", "d_fin_amount", "d_fin_net"])
    w = Window.partitionBy(*key).orderBy("biz_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.withColumns({"c_qty": F.sum("d_qty").over(w), "c_amount": F.sum("d_amount").over(w),
                       "c_fin_amount": F.sum("d_fin_amount").over(w)})
    prev = Window.partitionBy(*key).orderBy("biz_date")
    g = g.withColumns({"o_qty": F.coalesce(F.lag("c_qty").over(prev), F.lit(0)),
                       "o_amount": F.coalesce(F.lag("c_amount").over(prev), F.lit(0)),
                       "o_fin_amount": F.coalesce(F.lag("c_fin_amount").over(prev), F.lit(0))})
    return _balances(g.filter(F.col("biz_date") >= F.lit(first)), key)


def _one_day(f: DataFrame, day: dt.date, key: list[str] = K) -> DataFrame:
    """Opening and closing of one day in a single aggregation per key: no window, no day grid."""
    d = F.lit(day)
    before, today = F.col("biz_date") < d, F.col("biz_date") == d
    aggs = [L.group_mode()]
    for c in ("qty", "amount", "fin_amount"):
        aggs.append(F.coalesce(F.sum(F.when(before, F.col(f"d_{c}"))), F.lit(0)).alias(f"o_{c}"))
    for c in ("qty", "amount", "net", "fin_amount", "fin_net"):
        aggs.append(F.coalesce(F.sum(F.when(today, F.col(f"d_{c}"))), F.lit(0)).alias(f"d_{c}"))
    g = f.groupBy(*key).agg(*aggs)
    return g.withColumns({"biz_date": d, "c_qty": F.col("o_qty") + F.col("d_qty"),
                          "c_amount": F.col("o_amount") + F.col("d_amount"),
                          "c_fin_amount": F.col("o_fin_amount") + F.col("d_fin_amount")})


def _balances(g: DataFrame, key: list[str] = K) -> DataFrame:
    """01.1, 01.2 and 07.2 entries from per-day opening (o_), flow (d_) and closing (c_) columns."""
    tax = F.col("tax")
    g = g.withColumns({"o_net": net(F.col("o_amount"), tax), "o_fin_net": net(F.col("o_fin_amount"), tax),
                       "c_net": net(F.col("c_amount"), tax), "c_fin_net": net(F.col("c_fin_amount"), tax)})
    nonzero_open = (F.col("o_qty") != 0) | (F.col("o_amount") != 0) | (F.col("o_fin_amount") != 0)
    nonzero_close = (F.col("c_qty") != 0) | (F.col("c_amount") != 0) | (F.col("c_fin_amount") != 0)
    opening = _balance_entry(g.filter(nonzero_open), "01", 1, F.col("o_qty"), F.col("o_amount"), F.col("o_net"),
                             F.col("o_fin_amount"), F.col("o_fin_net"), key=key)
    closing = _balance_entry(g.filter(nonzero_close), "01", 2, F.col("c_qty"), F.col("c_amount"), F.col("c_net"),
                             F.col("c_fin_amount"), F.col("c_fin_net"), key=key)
    gap_net = F.col("c_net") - (F.col("o_net") + F.col("d_net"))
    gap_fin = F.col("c_fin_net") - (F.col("o_fin_net") + F.col("d_fin_net"))
    adjust = _balance_entry(g.filter((gap_net != 0) | (gap_fin != 0)), "07", 2, _zero(QTY), _zero(),
                            gap_net, _zero(), gap_fin, key=key)
    return opening.unionByName(closing).unionByName(adjust)


def reconcile_closing(opening_entries: DataFrame, flows: DataFrame, stock: DataFrame, day,
                      key: list[str] = K, match: list[str] | None = None) -> DataFrame:
    """Closing from lot valuation (0 where none); the gap to opening + in - out goes to 07.2.

    Flows and stock are matched on the key without vendor, since a key has
    one vendor (checked by the store-close validation).
    """
    d = L.as_date(day)
    k4 = match or ["store_no", "contract_no", "goods_id", "tax"]
    # Stock without a contract or bin is a key like any other; plain equality would never match it.
    codes, none = [c for c in ("contract_no", "bin_no") if c in k4], F.lit("\x00")
    opening_entries, flows, stock = (x.withColumns({c: F.coalesce(F.col(c), none) for c in codes})
                                     for x in (opening_entries, flows, stock))
    o = opening_entries.filter((F.col("entry_type") == "01") & (F.col("biz_date") == F.lit(d))).groupBy(*k4).agg(
        F.min("vendor_id").alias("_ov"), F.sum("qty1").alias("o_qty"), F.sum("amount1").alias("o_amount"),
        F.sum("net1").alias("o_net"), F.sum("fin_amount1").alias("o_fin_amount"), F.sum("fin_net1").alias("o_fin_net"),
        F.min("mode").alias("_om"))
    fl = flows.filter(F.col("biz_date") == F.lit(d)).groupBy(*k4).agg(
        F.min("vendor_id").alias("_fv"), F.sum("d_qty").alias("d_qty"), F.sum("d_amount").alias("d_amount"),
        F.sum("d_net").alias("d_net"), F.sum("d_fin_amount").alias("d_fin_amount"),
        F.sum("d_fin_net").alias("d_fin_net"), F.min("mode").alias("_fm"))
    s = stock.groupBy(*k4).agg(F.min("vendor_id").alias("_sv"), F.sum("qty").alias("s_qty"),
                               F.sum("amount").alias("s_amount"), F.sum("fin_amount").alias("s_fin_amount"))
    x = o.join(fl, k4, "full_outer").join(s, k4, "full_outer").withColumn("biz_date", F.lit(d))
    x = x.withColumns({c: F.nullif(F.col(c), none) for c in codes})
    x = x.withColumns({"vendor_id": F.coalesce("_fv", "_ov", "_sv"), "mode": F.coalesce("_fm", "_om", F.lit("1"))})
    zero = F.lit(0)
    c = {f: F.coalesce(F.col(f"s_{f}"), zero) for f in ("qty", "amount", "fin_amount")}
    c["net"] = net(c["amount"], F.col("tax"))
    c["fin_net"] = net(c["fin_amount"], F.col("tax"))
    raw = {f: F.coalesce(F.col(f"o_{f}"), zero) + F.coalesce(F.col(f"d_{f}"), zero) for f in SLOT}
    closing = _balance_entry(x.filter((c["qty"] != 0) | (c["amount"] != 0) | (c["fin_amount"] != 0)),
                             "01", 2, c["qty"], c["amount"], c["net"], c["fin_amount"], c["fin_net"], key=key)
    gaps = {f: c[f] - raw[f] for f in SLOT}
    any_gap = None
    for g in gaps.values():
        any_gap = (g != 0) if any_gap is None else any_gap | (g != 0)
    adjust = _balance_entry(x.filter(any_gap), "07", 2, gaps["qty"], gaps["amount"], gaps["net"],
                            gaps["fin_amount"], gaps["fin_net"], key=key)
    return closing.unionByName(adjust)


def valuation_with_fin(lots: DataFrame, stores: DataFrame, vendor_terms: DataFrame) -> DataFrame:
    """Store stock per key at lot cost and at the second (financial) cost."""
    lots = lots.withColumns({c: code(c) for c in ("store_no", "contract_no", "bin_no")})
    lots = lots.join(L.dc_sites(stores, live_only=False), "store_no", "left_anti").filter(L.lot_balance() != 0)
    lots = L.fill_lot_contract(lots, vendor_terms)
    bal = L.lot_balance()
    return lots.groupBy(*K).agg(F.sum(bal).cast(QTY).alias("qty"),
                                F.sum(value(bal, F.col("price"))).cast(MONEY).alias("amount"),
                                F.sum(value(bal, F.coalesce(F.col("price2"), F.col("price")))).cast(MONEY)
                                .alias("fin_amount"))


# ---------------------------------------------------------------- attributes and the ledger

def active_discounts(discounts: DataFrame, day, last=None) -> DataFrame:
    """The promotion in force per store and goods on ``day``, or on each day to ``last``.

    A row of ``discounts`` offers one goods of a paper in every store it lists.
    Papers covering the day count if they are in force (tag & 3 = 2) or were
    cancelled that day. The price is the listed one, for several at one amount
    (type 2) r2(amount / qty); papers of mixed groups (type 3) get the suffix
    'D'. The latest confirmed paper wins per store and goods; ties merge to the
    highest paper and end, and the lowest type, start and price.
    """
    first = L.as_date(day)
    last = L.as_date(last) if last is not None else first
    in_force = F.col("tag").bitwiseAND(3) == 2
    p = discounts.filter((F.col("begin_date") <= F.lit(last)) & (F.col("end_date") >= F.lit(first))
                         & (F.col("begin_date") <= F.col("end_date")) & (in_force | bit_set("tag", 1)))
    days = F.when(in_force, F.sequence(F.greatest("begin_date", F.lit(first)), F.least("end_date", F.lit(last)))
                  ).otherwise(F.array(F.to_date("updated_at")))
    kind, paper = code("dis_type"), code("paper_no")
    x = p.select(
        F.explode(days).alias("biz_date"), "stores", "goods_id",
        F.when(kind == "3", F.concat(paper, F.lit("D"))).otherwise(paper).alias("paper_no"), kind.alias("dis_type"),
        "begin_date", "end_date", "confirmed_date",
        F.when(kind == "2", r2(div(F.col("amount"), F.col("qty")))).otherwise(F.col("price")).cast(MONEY).alias("price"))
    x = x.filter(_in_range(F.col("biz_date"), first, last)
                 & (F.col("biz_date") >= F.col("begin_date")) & (F.col("biz_date") <= F.col("end_date")))
    x = x.withColumn("store_no", F.explode(F.transform("stores", code))).drop("stores").filter(F.col("store_no").isNotNull())
    key = ["biz_date", "store_no", "goods_id"]
    # One row per confirmation day first, so that the latest is found without a window.
    x = x.groupBy(*key, "confirmed_date").agg(
        F.max("paper_no").alias("paper_no"), F.min("dis_type").alias("dis_type"), F.min("begin_date").alias("begin_date"),
        F.max("end_date").alias("end_date"), F.min("price").alias("price"))
    columns = ["paper_no", "dis_type", "begin_date", "end_date", "confirmed_date", "price"]
    return x.groupBy(*key).agg(F.max_by(F.struct(*columns), "confirmed_date").alias("_d")).select(*key, "_d.*")


def enrich(entries: DataFrame, goods: DataFrame, contracts: DataFrame, day_prices: DataFrame,
           discounts: DataFrame) -> DataFrame:
    """Category from goods; mode from business-type B contracts; price from day prices, else the
    entry's, the goods', else 1.01; promotion type from day prices, else 17 if discounted."""
    g = goods.select("goods_id", code("category_no").alias("category_no"),
                     F.col("sale_price").alias("_gp")).dropDuplicates(["goods_id"])
    c = (contracts.filter(F.col("business_type") == "B")
         .select(code("contract_no").alias("contract_no"), F.col("mode").alias("_cm")).dropDuplicates(["contract_no"]))
    dp = day_prices.select(code("store_no").alias("store_no"), "goods_id", F.col("sale_price").alias("_dp"),
                           F.col("promo_type").alias("_pt")).dropDuplicates(["store_no", "goods_id"])
    disc = discounts.select("biz_date", "store_no", "goods_id", F.lit(True).alias("_disc"))
    x = (entries.join(g, "goods_id", "left").join(c, "contract_no", "left")
         .join(dp, ["store_no", "goods_id"], "left")
         .join(disc, ["biz_date", "store_no", "goods_id"], "left"))
    price = F.coalesce("_dp", "sale_price", "_gp", F.lit(DEFAULT_SALE_PRICE).cast(MONEY)).cast(MONEY)
    promo = F.coalesce(F.col("_pt"), F.when(F.col("_disc"), F.lit(DISCOUNTED_PROMO)))
    return x.withColumns({"mode": F.coalesce("_cm", "mode"), "sale_price": price, "promo_type": promo}).drop(
        "_gp", "_cm", "_dp", "_pt", "_disc")


# ---------------------------------------------------------------- the close of a range of days

def _in_range(c: Column, first: dt.date, last: dt.date) -> Column:
    return (c >= F.lit(first)) & (c <= F.lit(last))


def range_receipt_counts(receipts: DataFrame, lines: DataFrame, first, last) -> DataFrame:
    """Distinct (POS, serial) receipts per processing day, store and goods among completed sales."""
    from lotbook.operators.intake import distinct_lines, distinct_receipts
    r = distinct_receipts(receipts, _in_range(F.col("processed_date"), first, last) & (F.col("trade_type") == 0)
        & (F.col("trade_status") == 2)).select("receipt_id", F.col("processed_date").alias("biz_date"),
                                               code("store_no").alias("store_no"), "pos_no", "serial")
    x = distinct_lines(lines).select("receipt_id", "goods_id").join(r, "receipt_id", "inner")
    return x.groupBy("biz_date", "store_no", "goods_id").agg(
        F.countDistinct("pos_no", "serial").alias("receipt_count"))


def prior_closing(ledger: DataFrame, day, key: list[str] = K) -> DataFrame | None:
    """The closing (01.2) of a published ledger on the day before ``day`` as one flow row per key,
    or None when that day was not published (then openings come from the journal)."""
    prev = L.as_date(day) - dt.timedelta(days=1)
    rows = ledger.filter((F.col("biz_date") == F.lit(prev)) & (F.col("entry_type") == "01"))
    if not rows.limit(1).count():
        return None
    has_fin = "fin_amount2" in ledger.columns
    zero = F.lit(0)
    return rows.groupBy(*key).agg(
        F.sum("qty2").cast(QTY).alias("d_qty"), F.sum("amount2").cast("decimal(18,2)").alias("d_amount"),
        F.sum("net2").cast("decimal(18,2)").alias("d_net"),
        F.sum(F.col("fin_amount2") if has_fin else zero).cast("decimal(18,2)").alias("d_fin_amount"),
        F.sum(F.col("fin_net2") if has_fin else zero).cast("decimal(18,2)").alias("d_fin_net"),
        F.min("mode").alias("mode")).withColumn("biz_date", F.lit(prev))


def close_range(t, first, last, closing: str = "auto", as_of: dt.datetime | None = None) -> DataFrame:
    """The store ledger of every day in [first, last], each day's closing the next day's opening.

    ``t`` is a :class:`lotbook.sources.tables.Tables`. ``closing`` is
    'rollforward', 'reconcile' (closing from lot valuation, meaningful for
    the newest day only, as lots hold today's stock) or 'auto': roll forward
    when any store has a movement after ``last``, else reconcile. When the
    folder holds the published ``ledger`` with the day before ``first``, its
    closing opens the range and only the range's movements are read;
    otherwise openings are the running flows of the whole journal. A close that
    runs (``as_of``, by default now) on its own day or early the next morning
    values lots at their supplier's current tax.
    """
    first, last = L.as_date(first), L.as_date(last)
    prior = prior_closing(t.ledger, first) if t.has("ledger") else None
    days = F.col("biz_date") <= F.lit(last)
    if prior is not None:
        days = days & (F.col("biz_date") >= F.lit(first))
    moves = prepare_movements(t.movements, t.demand, t.stores, days)
    # The folded entries feed both the flows of all days and the postings of the range.
    ent = movement_entries(moves).checkpoint()
    flows = day_flows(ent)
    if prior is not None:
        flows = flows.unionByName(prior.select(*flows.columns))
    balances = opening_and_rollforward(flows, first, last)
    if closing == "auto":
        later = (L.trim_movement_codes(t.movements.filter(F.col("biz_date") > F.lit(last)))
                 .join(L.dc_sites(t.stores, live_only=False), "store_no", "left_anti").limit(1).count())
        closing = "rollforward" if later else "reconcile"
    if closing == "reconcile":
        lots = L.lot_tax_sync(t.lots, t.vendor_terms, last, as_of or dt.datetime.now(dt.timezone.utc))
        stock = valuation_with_fin(lots, t.stores, t.vendor_terms)
        balances = _reconciled(balances, flows, stock, last)
    day_moves = moves.filter(F.col("biz_date") >= F.lit(first))
    memo = reason_entries(day_moves, t.demand, t.get("adjustment_docs"))
    parts = [ent.filter(_in_range(F.col("biz_date"), first, last)), balances, memo]
    parts.append(concession_entries(t.cost_lines, t.receipts, t.get("settlements"), t.vendor_terms, first, last))
    parts.append(group_sale_entries(t.cost_lines, t.receipts, first, last))
    rebates = not_posted_elsewhere(t.get("rebates"), t.get("rebate_log"), first, last)
    parts.append(rebate_entries(rebate_sums(rebates, t.goods, t.contracts, t.store_goods, first, last)))
    entries = parts[0]
    for p in parts[1:]:
        entries = entries.unionByName(p)
    disc = active_discounts(t.get("discounts"), first, last)
    enriched = enrich(entries, t.goods, t.contracts, t.get("day_prices"), disc)
    rc = range_receipt_counts(t.receipts, t.receipt_lines, first, last)
    return sum_ledger_by_day(enriched, rc)


def _reconciled(balances: DataFrame, flows: DataFrame, stock: DataFrame, day) -> DataFrame:
    """Replace the newest day's roll-forward closing and adjustment by the reconciled ones."""
    d = F.lit(L.as_date(day))
    last_day = F.col("biz_date") == d
    is_opening = (F.col("entry_type") == "01") & (F.col("qty2") == 0) & (F.col("amount2") == 0) & (
        F.col("fin_amount2") == 0)
    kept = balances.filter(~last_day | is_opening)
    return kept.unionByName(reconcile_closing(balances, flows, stock, day))


def sum_ledger_by_day(entries: DataFrame, receipt_counts: DataFrame) -> DataFrame:
    """Sum enriched entries by day, key, type, category, mode, price and promotion type.

    The slot-2 quantity of sales (02, 03) is the number of receipts of the
    store and goods that day, stamped after summing as it does not add up."""
    key = ["biz_date", *K, "entry_type", "category_no", "mode", "sale_price", "promo_type"]
    out = entries.groupBy(*key).agg(*[F.sum(c).cast(QTY if c.startswith("qty") else MONEY).alias(c)
                                      for c in AMOUNTS])
    rc = receipt_counts.select("biz_date", "store_no", "goods_id", F.col("receipt_count").cast(QTY).alias("_rc"))
    out = out.join(rc, ["biz_date", "store_no", "goods_id"], "left")
    out = out.withColumn("qty2", F.when(F.col("entry_type").isin("02", "03"), F.coalesce("_rc", _zero(QTY)))
                         .otherwise(F.col("qty2")).cast(QTY)).drop("_rc")
    return out.select(*LEDGER_COLUMNS)


def flow_table(entries: DataFrame) -> DataFrame:
    """Opening, in and out per day and key, for each of quantity, amount, net and financial amounts."""
    t = F.col("entry_type")
    cols = []
    for f in SLOT:
        dtype = QTY if f == "qty" else MONEY
        opening = F.when(t == "01", F.col(f"{f}1"))
        in_ = (F.when(t.isin("04", "06", "07"), F.col(f"{f}1")).otherwise(0)
               + F.when(t == "04", F.col(f"{f}2")).otherwise(0))
        out = (F.when(t == "05", F.col(f"{f}1")).otherwise(0) + F.when(t.isin("05", "06"), F.col(f"{f}2")).otherwise(0)
               + F.when(t.isin("02", "03"), F.col(f"{f}1" if f == "qty" else f"{f}2")).otherwise(0))
        cols += [F.coalesce(F.sum(opening), _zero(dtype)).cast(dtype).alias(f"open_{f}"),
                 F.sum(in_).cast(dtype).alias(f"in_{f}"), F.sum(out).cast(dtype).alias(f"out_{f}")]
    return entries.groupBy("biz_date", *K).agg(L.group_mode(), *cols)


def publish(ledger: DataFrame, path: str) -> None:
    """Write ledger days as date partitions, replacing only the days written (dynamic overwrite)."""
    (ledger.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("biz_date").parquet(path))
