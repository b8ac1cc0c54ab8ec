"""One run over a made-up queue that holds every kind of demand, against values worked out by hand."""

from pyspark.sql import functions as F

from lotbook.operators import queue as Q
from lotbook.plans import batch_jobs
from lotbook.sources.tables import Overlay, Tables

from .rows import D, day, write_tables

SHOP, DC = "0001", "0900"


def _goods(goods_id, kind="N", tag=0):
    return {"goods_id": goods_id, "goods_no": str(goods_id), "goods_type": kind, "tag": tag, "property": 0,
            "sale_price": D(5), "sale_tax_pct": D(13)}


def _lot(lot_id, goods_id, available, price, store=SHOP, **more):
    return {"lot_id": lot_id, "store_no": store, "goods_id": goods_id, "vendor_id": 7, "contract_no": "C1", "mode": "1",
            "move_type": "2", "lot_qty": D(available), "available": D(available), "locked": D(0), "pending": D(0), "price": D(price),
            "amount": D(0), "tax": D("1.13"), "lot_date": day("2026-12-01")} | more


def _demand(demand_id, goods_id, qty, amount, kind="3", store=SHOP, **more):
    return {"demand_id": demand_id, "biz_date": day("2026-12-31"), "trade_date": day("2026-12-31"), "store_no": store,
            "goods_id": goods_id, "move_type": kind, "qty": D(qty), "amount": D(amount), "open_qty": D(qty),
            "open_amount": D(amount), "paper_no": f"P{demand_id}"} | more


def _part(goods_id, part_id, kind, **more):
    return {"goods_id": goods_id, "part_id": part_id, "part_kind": kind, "tag": 0} | more


TABLES = {
    "stores": [{"store_no": SHOP, "store_type": 1, "tag": 0}, {"store_no": DC, "store_type": 3, "tag": 0}],
    "goods": [_goods(1), _goods(2, "C"), _goods(3), _goods(4), _goods(5, tag=2048), _goods(6, tag=512), _goods(7, "B"), _goods(8),
              _goods(9, "C"), _goods(10, tag=2048), _goods(11), _goods(12, "C")],
    # Bundle 12 holds bundle 2; the only part of bundle 9 is withdrawn.
    "goods_parts": [_part(2, 3, "bundle", part_qty=D(1)), _part(2, 4, "bundle", part_qty=D(2)), _part(5, 6, "split", ratio=D(4)),
                    _part(7, 8, "assembly", part_qty=D(2)), _part(9, 3, "bundle", part_qty=D(1), tag=1),
                    _part(12, 2, "bundle", part_qty=D(1))],
    "store_goods": [{"store_no": SHOP, "goods_id": g} for g in (5, 6)],
    "vendor_terms": [{"store_no": SHOP, "goods_id": g, "vendor_id": 7, "contract_no": "C1", "mode": "1", "buy_price": D(2),
                      "tax": D("1.13")} for g in (5, 6)],
    "lots": [_lot(1, 1, 5, 2), _lot(3, 3, 1, 1), _lot(4, 4, 10, 1), _lot(6, 6, 3, 8), _lot(8, 8, 5, 3),
             _lot(20, 1, 2, 2, DC, bin_no="A"),
             _lot(30, 1, 0, "2.5", move_type="3", lot_qty=D(-2), pending=D(2)), _lot(31, 11, 0, 1, move_type="3", lot_qty=D(-4), pending=D(4))],
    "office_papers": [{"paper_id": 900, "kind": "cut_order", "paper_date": day("2026-12-31"), "store_no": SHOP, "goods_id": 5, "qty": D(4)},
                      {"paper_id": 901, "kind": "lot_log", "paper_date": day("2026-12-01"), "store_no": SHOP, "lot_id": 1, "serial": 4}],
    "stock_accounts": [{"store_no": SHOP, "goods_id": 1, "qty": D(5), "amount": D(10)}],
    "demand": [
        _demand(101, 1, 1, 4, "10"), _demand(102, 1, -2, 0, lot_id=30), _demand(103, 1, -5, -20), _demand(104, 2, -2, -10),
        _demand(105, 5, -6, -12), _demand(106, 7, -2, -30), _demand(107, 9, -1, -3), _demand(108, 1, -3, -9, store=DC, bin_no="A"),
        _demand(109, 1, -1, -3, store=DC), _demand(110, 10, -1, -2), _demand(111, 1, 0, -5), _demand(112, 11, -4, 0, lot_id=31),
        _demand(113, 12, -1, -6), _demand(114, 1, -9, -9) | {"open_qty": D(0), "open_amount": D(0)}]}

LEFT = {107: (-1, -3, Q.NO_COMPONENT), 108: (-1, -3, Q.BEYOND_BIN), 109: (-1, -3, Q.NO_BIN), 110: (-1, -2, Q.STILL_SHORT),
        112: (-4, 0, Q.NOT_COVERED)}


def test_every_kind_of_demand_draws_on_one_stock(spark, tmp_path):
    t = Tables(spark, write_tables(spark, TABLES))
    run = batch_jobs.batch_run(t)
    report = {r.demand_id: r for r in run["report"].collect()}
    assert set(report) == {d["demand_id"] for d in TABLES["demand"]} - {114}
    for demand_id, r in report.items():
        assert (r.left_qty, r.left_amount, r.reason) == LEFT.get(demand_id, (0, 0, None))
        assert (r.posted_qty + r.left_qty, r.posted_amount + r.left_amount) == (r.open_qty, r.open_amount)

    lots = {r.lot_id: r for r in run["lots"].collect()}
    available = {k: float(lots[k].available) for k in (1, 3, 4, 6, 8, 20)}
    # The return joins lot 1, the true-up takes 2 and the sale the other 4; 4 + 2 units of goods 5 take 1.5 of their parent.
    assert available == {1: 0, 3: 0, 4: 4, 6: 1.5, 8: 1, 20: 0}
    assert (lots[30].pending, lots[31].pending) == (0, 4)
    opened = {r.goods_id: r for k, r in lots.items() if k > 31}
    assert set(opened) == {1, 3, 5, 7} and len(lots) == 8 + 4
    assert (opened[1].pending, opened[3].pending, opened[5].available, opened[7].available) == (1, 2, 0, 0)
    assert (opened[5].price, opened[7].price) == (2, 6)          # 8 for 4 units; 2 parts of 3 each

    moves = run["movements"].collect()
    assert len({m.movement_id for m in moves}) == len(moves) and {m.lot_id for m in moves} - {0} <= set(lots)
    sums = {}
    for m in moves:
        sums[m.demand_id] = sums.get(m.demand_id, 0) + m.qty
    assert all(sums.get(k, 0) == r.posted_qty for k, r in report.items() if k not in (104, 113))
    assert sum(m.amount for m in moves if m.demand_id in (104, 113)) == -16
    assert sum(m.qty for m in moves if m.kind < 2) == sum(
        r.available + r.locked - r.pending for r in lots.values()) - sum(
        r["available"] + r["locked"] - r["pending"] for r in TABLES["lots"]) - 0

    log = sorted((r.serial, r.direction, r.qty) for r in run["lot_log"].filter("lot_id = 1").collect())
    assert log == [(5, 1, 1), (6, -1, 2), (7, -1, 4)]
    assert run["lot_log"].filter("lot_id = 30").count() == 1
    assert run["split_records"].select("demand_id", "cut_order", "child_qty").orderBy("demand_id").collect() == [
        (105, False, 2), (900, True, 4)]
    assert [(r.goods_id, r.price, r.parent_id) for r in run["last_costs"].collect()] == [(5, 2, 6)]
    assert [(r.goods_id, r.qty) for r in run["stock_accounts"].collect()] == [(1, -1)]

    # Over what this run left, the next one posts nothing more.
    after = Overlay(t, **{k: run[k] for k in ("demand", "lots")}, cut_orders=t.get("cut_orders").limit(0))
    again = batch_jobs.batch_run(after)
    assert again["report"].filter("posted_qty <> 0 OR posted_amount <> 0").count() == 0
    assert again["movements"].count() == 0


def test_a_finished_run_is_not_run_again(spark, tmp_path):
    few = TABLES | {"demand": [_demand(103, 1, -5, -20)], "office_papers": []}
    root, out = write_tables(spark, few), str(tmp_path)
    first = batch_jobs.run_costing_batch(spark, root, out, "r1").collect()
    written = spark.read.parquet(f"{out}/movements").count()
    write_tables(spark, {"demand": [_demand(104, 1, -1, -4)]}, root)
    assert batch_jobs.run_costing_batch(spark, root, out, "r1").collect() == first
    assert spark.read.parquet(f"{out}/movements").select(F.count("*")).first()[0] == written
