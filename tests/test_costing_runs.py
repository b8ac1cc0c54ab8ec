"""Costing runs against a step-by-step model, on small made-up lots and demand."""

import shutil
from decimal import ROUND_HALF_UP

import pytest

from lotbook.plans import run_jobs
from lotbook.sources.tables import Tables
from tests.rows import D, day, write_tables

LOT_DATE = day("2026-12-01")


def _lot(lot_id, store, goods, available, price, mode="1", **kw):
    row = {"lot_id": lot_id, "store_no": store, "goods_id": goods, "vendor_id": 7, "contract_no": "C000007",
           "mode": mode, "move_type": "2", "lot_qty": D(available), "available": D(available), "locked": D(0),
           "pending": D(0), "price": D(price), "amount": D(0), "tax": D("1.13"), "lot_date": LOT_DATE}
    row.update(kw)
    return row


def _sale(demand_id, store, goods, qty, amount, bin_no=None, serial=1, item=1):
    return {"demand_id": demand_id, "biz_date": day("2026-12-31"), "trade_date": day("2026-12-31"),
            "store_no": store, "goods_id": goods, "move_type": "3", "qty": -D(qty), "open_qty": -D(qty),
            "amount": -D(amount), "open_amount": -D(amount), "bin_no": bin_no,
            "paper_no": f"001{serial:04d}{item:03d}"}


def _tables():
    lots = [
        _lot(10, "0001", 1, 5, "2.00"),
        _lot(9, "0001", 1, 3, "2.00"),             # same price and day: "10" sorts before "9" as text
        _lot(11, "0001", 1, 4, "1.50", mode="4"),  # consignment comes after outright
        _lot(12, "0001", 1, 0, "1.00"),            # empty: never used
        _lot(20, "0002", 2, 2, "3.00", bin_no="A"),
        _lot(21, "0002", 2, 9, "2.50", bin_no="B"),
        _lot(30, "0001", 3, 1, "4.00"),
        # A negative sale lot that a shortfall of goods 3 at its default terms adds to.
        _lot(31, "0001", 3, 0, "6.0000", move_type="3", lot_qty=D(-2), vendor_id=8, contract_no="C000008"),
    ]
    demand = [
        _sale(100, "0001", 1, 4, "10.01", serial=1),
        _sale(101, "0001", 1, 6, "12.00", serial=2),
        _sale(102, "0001", 1, 5, "7.00", serial=3),   # 2 left in lot 11, 3 short
        _sale(103, "0002", 2, 3, "9.00", bin_no="A", serial=4),  # bin A holds 2
        _sale(104, "0002", 2, 3, "9.00", bin_no="B", serial=5),
        _sale(105, "0001", 3, 2, "8.00", serial=6),   # 1 real, 1 onto lot 31
        _sale(106, "0001", 4, 1, "3.00", serial=7),   # nothing stocked: a new provisional lot
        _sale(107, "0001", 4, 2, "6.00", serial=8),   # adds to the lot 106 opens
    ]
    receipts = [{"receipt_id": 500 + i, "trade_date": day("2026-12-31"), "store_no": d["store_no"], "pos_no": "001",
                 "serial": i + 1, "amount": D(0), "trade_type": 0, "trade_status": 2,
                 "sent_at": ts_("2026-12-31 10:00:00")} for i, d in enumerate(demand)]
    lines = [{"receipt_id": 500 + i, "item": 1, "goods_id": d["goods_id"], "qty": -d["qty"], "amount": -d["amount"],
              "sale_price": D(1), "discount": D("1.00"), "sent_at": ts_("2026-12-31 10:00:00")}
             for i, d in enumerate(demand)]
    goods = [{"goods_id": g, "goods_type": "N", "sale_price": D(p), "tag": 0, "property": 0}
             for g, p in ((1, "3"), (2, "4"), (3, "6"), (4, "9.50"))]
    store_goods = [{"store_no": "0001", "goods_id": 3, "main_vendor_id": 8},
                   {"store_no": "0001", "goods_id": 4, "sale_price": D("9.00")}]
    vendor_terms = [{"store_no": "0001", "goods_id": 3, "vendor_id": 8, "contract_no": "C000008", "mode": "1",
                     "buy_price": D(6), "tax": D("1.13")}]
    stores = [{"store_no": s, "store_type": 1, "tag": 0} for s in ("0001", "0002")]
    return dict(lots=lots, demand=demand, receipts=receipts, receipt_lines=lines, goods=goods,
                store_goods=store_goods, vendor_terms=vendor_terms, stores=stores,
                contracts=[{"contract_no": "C000007", "vendor_id": 7, "mode": "1", "tag": 2}],
                movements=[], cost_lines=[{"receipt_id": 500, "item": 1, "sort": 3, "biz_date": day("2026-12-30"),
                                           "goods_id": 1, "qty": D(1), "amount": D(1), "cost": D(1), "mode": "1",
                                           "vendor_id": 7, "tax": D(1)}])


def ts_(s):
    from tests.rows import ts
    return ts(s)


@pytest.fixture(scope="module")
def run(spark):
    root = write_tables(spark, _tables())
    yield run_jobs.sale_run(Tables(spark, root)), root
    shutil.rmtree(root)


def _model(tables, priority="123"):
    """Demand in id order takes what ranked lots still hold; the rest is short."""
    def rank(lot):
        keys = {"1": {"1": 0, "4": 1, "6": 2}.get(lot["mode"], 3), "2": lot["price"],
                "3": lot.get("produce_date") or lot["lot_date"]}
        order = priority if sorted(priority) == ["1", "2", "3"] else "123"
        return tuple(keys[k] for k in order) + (str(lot["lot_id"]),)

    left = {lot["lot_id"]: lot["available"] for lot in tables["lots"] if lot["available"] > 0}
    lots = sorted((lot for lot in tables["lots"] if lot["lot_id"] in left), key=rank)
    out = []
    for d in sorted(tables["demand"], key=lambda r: r["demand_id"]):
        need = -d["open_qty"]
        for lot in lots:
            if (lot["store_no"], lot["goods_id"]) != (d["store_no"], d["goods_id"]):
                continue
            if d["bin_no"] is not None and lot.get("bin_no") != d["bin_no"]:
                continue
            take = min(need, left[lot["lot_id"]])
            if take > 0:
                out.append((d["demand_id"], lot["lot_id"], take))
                left[lot["lot_id"]] -= take
                need -= take
        if need > 0:
            out.append((d["demand_id"], None, need))
    return out


def test_slices_follow_the_sequential_model(run):
    r, _ = run
    got = sorted(((s.demand_id, None if s.provisional else s.lot_id, s.qty) for s in r["slices"].collect()),
                 key=str)
    assert got == sorted(_model(_tables()), key=str)


@pytest.mark.parametrize("priority", ["123", "132", "213", "231", "312", "321", "9x"])
def test_allocation_under_every_priority(spark, priority):
    from lotbook.operators import allocation as A
    t = _tables()
    # Older but dearer lots, so the day key changes the order where price and mode tie or not.
    t["lots"] = t["lots"] + [_lot(40, "0001", 1, 2, "2.50", lot_date=day("2026-11-01")),
                             _lot(41, "0001", 1, 1, "2.00", produce_date=day("2026-10-01"))]
    root = write_tables(spark, t)
    try:
        tb = Tables(spark, root)
        got = sorted(((s.demand_id, s.lot_id, s.qty) for s in A.lot_allocate(tb.demand, tb.lots, priority=priority)
                      .collect()), key=str)
        assert got == sorted(_model(t, priority), key=str)
    finally:
        shutil.rmtree(root)


def test_amounts_and_discounts_follow_the_recurrence(run):
    r, _ = run
    s = {(x.demand_id, x.seq): x for x in r["slices"].collect()}
    for d in _tables()["demand"]:
        parts = [x for (i, _), x in s.items() if i == d["demand_id"]]
        assert sum(x.amount for x in parts) == -d["open_amount"]
        assert sum(x.discount for x in parts) == D("1.00")
    # Demand 102: 2 units from lot 11, then 3 short: 7.00 / 5 x 2 = 2.80, the rest 4.20.
    assert (s[(102, 1)].amount, s[(102, 2)].amount) == (D("2.80"), D("4.20"))
    q = (D("7.00") / 5 * 2).quantize(D("0.01"), ROUND_HALF_UP)
    assert s[(102, 1)].amount == q


def test_shortfalls_go_to_matching_or_new_lots(run):
    r, _ = run
    p = {x.demand_id: x for x in r["provisional"].collect()}
    assert p[105].lot_id == 31 and p[105].kind == 1
    assert p[106].lot_id == p[107].lot_id > 31
    assert (p[106].kind, p[107].kind) == (0, 1)
    assert p[102].lot_id not in (31, p[106].lot_id)
    lots = {x.lot_id: x for x in r["lots"].collect()}
    assert lots[31].pending == D(1) and lots[31].lot_qty == D(-3)
    new = lots[p[106].lot_id]
    assert (new.pending, new.available, new.lot_qty) == (D(3), D(0), D(-3))
    assert new.price == D("9.0000")  # the store's sale price (default tier 6)
    assert all(x.available >= 0 for x in lots.values())


def test_journal_cost_lines_and_log(run):
    r, _ = run
    m = r["movements"].collect()
    assert len({x.movement_id for x in m}) == len(m) == r["slices"].count()
    assert all(x.qty < 0 and x.move_type == "3" for x in m)
    cl = r["cost_lines"].collect()
    assert len({(x.receipt_id, x.item, x.sort) for x in cl}) == len(cl)
    # Receipt 500 item 1 already had sort 3: the new line continues at 4.
    assert sorted(x.sort for x in cl if x.receipt_id == 500) == [4]
    slices = r["slices"].collect()
    assert sum(x.cost for x in cl) == sum((x.qty * x.price).quantize(D("0.01"), ROUND_HALF_UP) for x in slices)
    # Only slices from real lots carry the second cost.
    assert sum(x.cost2 is None for x in cl) == sum(x.provisional for x in slices)
    log = r["lot_log"].collect()
    assert len({(x.lot_id, x.serial) for x in log}) == len(log)


def test_default_cost_tiers(spark):
    t = _tables()
    t["store_goods"] = [
        {"store_no": "0001", "goods_id": 1, "last_buy_price": D("1.10"), "last_vendor_id": 7},   # tier 2 by contract
        {"store_no": "0001", "goods_id": 2, "main_vendor_id": 9},                                # tier 3, agency ratio
        {"store_no": "0001", "goods_id": 3, "main_vendor_id": 1},                                # tier 4
        {"store_no": "0002", "goods_id": 1, "avg_stock_price": D("1.70"), "sale_tax": D("1.13")},  # tier 5
        {"store_no": "0002", "goods_id": 2, "sale_price": D("4.40")},                            # tier 6
        {"store_no": "0002", "goods_id": 4},                                                     # tier 7
    ]
    t["vendor_terms"] = [
        {"store_no": "0001", "goods_id": 2, "vendor_id": 9, "contract_no": "C000009 ", "mode": "6",
         "buy_price": D(5), "tax": D("1.13"), "real_pct": D(15)},
        {"store_no": "0001", "goods_id": 3, "vendor_id": 5, "mode": "4", "buy_price": D(7), "tax": D("1.09")},
        {"store_no": "0001", "goods_id": 3, "vendor_id": 6, "mode": "1", "buy_price": D(8), "tax": D("1.13")},
    ]
    root = write_tables(spark, t)
    try:
        got = {(r.store_no, r.goods_id): r for r in run_jobs.default_buy_price(spark, root).collect()}
        assert (got[("0001", 1)].tier, got[("0001", 1)].price, got[("0001", 1)].contract_no) == (2, D("1.1"), "C000007")
        assert (got[("0001", 2)].tier, got[("0001", 2)].price, got[("0001", 2)].contract_no) == (3, D("0.15"), "C000009")
        assert (got[("0001", 3)].tier, got[("0001", 3)].vendor_id) == (4, 6)
        assert (got[("0002", 1)].tier, got[("0002", 1)].tax) == (5, D("1.13"))
        assert (got[("0002", 2)].tier, got[("0002", 2)].tax) == (6, D(1))
        assert (got[("0002", 4)].tier, got[("0002", 4)].price, got[("0002", 4)].vendor_id) == (7, D("9.5"), 999999)
    finally:
        shutil.rmtree(root)


def test_returns_restock_or_share_a_new_lot(spark):
    t = _tables()
    ret = dict(_sale(200, "0001", 1, 1, "2.00"), move_type="10", qty=D(1), open_qty=D(1), amount=D(2),
               open_amount=D(2))
    t["demand"] = [ret,
                   dict(ret, demand_id=201, goods_id=4), dict(ret, demand_id=202, goods_id=4, open_qty=D(2))]
    # Lot 13 is empty and clearable: it comes after lot 10 although its id is higher; lot 9 is lower.
    t["lots"].append(_lot(13, "0001", 1, 0, "2.00", record_no="可清除"))
    root = write_tables(spark, t)
    try:
        r = run_jobs.return_run(Tables(spark, root))
        s = {x.demand_id: x for x in r["slices"].collect()}
        assert s[200].lot_id == 9 and s[200].kind == 1
        assert s[201].lot_id == s[202].lot_id > 31 and (s[201].kind, s[202].kind) == (0, 1)
        lots = {x.lot_id: x for x in r["lots"].collect()}
        assert lots[9].available == D(4) and lots[s[201].lot_id].available == D(3)
        assert all(x.qty < 0 and x.cost <= 0 for x in r["cost_lines"].collect())
    finally:
        shutil.rmtree(root)


def test_assembly_takes_demand_of_any_id(spark):
    # Made-up assembly of goods 5 from 2 of goods 1 and 1 of goods 3, for demand with ids near the largest there is.
    t = _tables()
    last = (1 << 63) - 1
    t["demand"] = [_sale(last - 1, "0001", 5, 1, "9.00"), _sale(last, "0001", 5, 2, "18.00")]
    t["goods_parts"] = [{"goods_id": 5, "part_id": p, "part_kind": "assembly", "part_qty": D(q), "tag": 0}
                        for p, q in ((1, 2), (3, 1))]
    root = write_tables(spark, t)
    try:
        made = {r.request_id: r for r in run_jobs.bom_assemble(spark, root).collect()}
        # The first takes 2 x 2.00 and 1 x 4.00, the second 4 x 2.00 and 2 at the default cost of 6.
        assert {k: (r.lot_qty, r.amount) for k, r in made.items()} == {last - 1: (D(1), D(8)), last: (D(2), D(20))}
        assert sorted(r.lot_id for r in made.values()) == [32, 33]
    finally:
        shutil.rmtree(root)
