"""DC close identities on the sf0.01 tables, and queue validations on made-up rows."""

import datetime as dt
import shutil
from collections import defaultdict

from pyspark.sql import functions as F

from lotbook.operators import dc_close as DC
from lotbook.plans import check_jobs, dc_jobs
from tests.rows import D, day, write_tables

DAY = dt.date(2026, 12, 15)


def test_dc_opening_plus_flows_equals_closing(spark, data_root):
    ledger = dc_jobs.dc_daily_ledger(spark, f"{data_root}/sf0.01", DAY, closing="rollforward").collect()
    acc = defaultdict(lambda: [D(0)] * 3)

    def add(key, sign, vals):
        acc[key] = [a + sign * v for a, v in zip(acc[key], vals)]

    for r in ledger:
        k = (r.store_no, r.contract_no, r.goods_id, r.tax, r.bin_no)
        s1, s2 = (r.qty1, r.amount1, r.net1), (r.qty2, r.amount2, r.net2)
        t = r.entry_type
        if t == "01":
            add(k, 1, s1)
            add(k, -1, s2)
        if t in ("04", "06", "07", "08"):
            add(k, 1, s1)
        if t == "05":
            add(k, -1, s1)
            add(k, 1, s2)
        if t in ("04", "06"):
            add(k, -1, s2)
        if t == "07":
            add(k, 1, s2)
        if t == "02":
            add(k, -1, (r.qty1, r.amount2, r.net2))
    bad = {k: v for k, v in acc.items() if any(v)}
    assert not bad, list(bad.items())[:3]


def test_consolidation_sums_bins_and_offsets_deliveries(spark, data_root):
    dc = dc_jobs.dc_daily_ledger(spark, f"{data_root}/sf0.01", DAY)
    cons = DC.consolidate(dc)
    key = ["store_no", "contract_no", "goods_id", "tax", "entry_type"]
    a = {tuple(r[:5]): (r.q1, r.q2) for r in dc.groupBy(*key).agg(F.sum("qty1").alias("q1"),
                                                                 F.sum("qty2").alias("q2")).collect()}
    b = {tuple(r[:5]): (r.q1, r.q2) for r in cons.groupBy(*key).agg(F.sum("qty1").alias("q1"),
                                                                   F.sum("qty2").alias("q2")).collect()}
    assert set(a) == set(b)
    for k, (q1, q2) in a.items():
        flip = -1 if k[4] in ("04", "05") else 1
        assert b[k] == (q1, flip * q2)


def test_check_demand_reports_each_problem(spark):
    def sale(demand_id, store, goods, need, bin_no=None):
        return {"demand_id": demand_id, "biz_date": day("2026-12-31"), "store_no": store, "goods_id": goods,
                "move_type": "3", "qty": -D(need), "open_qty": -D(need), "amount": D(0), "open_amount": D(0),
                "paper_no": "x", "bin_no": bin_no}

    def lot(lot_id, store, goods, available, bin_no=None):
        return {"lot_id": lot_id, "store_no": store, "goods_id": goods, "move_type": "2", "lot_qty": D(available),
                "available": D(available), "locked": D(0), "pending": D(0), "price": D(1), "amount": D(0),
                "tax": D(1), "lot_date": day("2026-12-01"), "bin_no": bin_no}

    tables = {
        "stores": [{"store_no": "0001", "store_type": 1, "tag": 0}, {"store_no": "9001", "store_type": 3, "tag": 0}],
        "goods": [{"goods_id": g, "goods_type": "N", "sale_price": D(1), "tag": tag, "property": 0}
                  for g, tag in ((1, 0), (2, 2048), (3, 2048), (10, 512))],
        "goods_parts": [{"goods_id": 2, "part_id": 10, "part_kind": "split", "ratio": D(2), "tag": 0}],
        # Made-up queue: a blank store, a DC sale without a bin, DC demand beyond its bin,
        # a split child whose parent is short, and a split child without any recipe.
        "demand": [sale(1, " ", 1, 1), sale(2, "9001", 1, 1), sale(3, "9001", 1, 5, "A"), sale(4, "0001", 2, 10),
                   sale(5, "0001", 3, 1)],
        "lots": [lot(100, "9001", 1, 2, "A"), lot(101, "0001", 10, 3)],
    }
    root = write_tables(spark, tables)
    try:
        got = {(r.check, r.ref if r.ref else r.goods_id) for r in check_jobs.check_demand(spark, root).collect()}
        assert got == {("blank store", "1"), ("DC sale without bin", "2"), ("DC demand above bin stock", "3"),
                       ("split goods still short", 2), ("split request without recipe", 3)}
    finally:
        shutil.rmtree(root)
