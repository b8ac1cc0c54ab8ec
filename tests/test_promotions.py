"""Promotions in force and rebates, on made-up discount papers and rebate rows."""

import datetime as dt
import re

from lotbook.operators import close as C
from lotbook.operators import sales as S
from tests.rows import D, day, frame, ts

DAY = day("2026-12-15")


def test_active_discounts_pick_the_latest_confirmed(spark):
    # Made-up discount papers: two in force for one goods, one cancelled that day, one ended.
    def paper(no, kind, begin, end, confirmed, goods, **more):
        return {"paper_no": no, "dis_type": kind, "begin_date": day(begin), "end_date": day(end), "tag": 2,
                "confirmed_date": day(confirmed), "stores": ["0001 ", None, "0001"], "goods_id": goods, **more}

    papers = frame(spark, "discounts", [
        paper("P1", "1", "2026-12-01", "2026-12-31", "2026-11-30", 1, price=D("5.00")),
        paper("P2", "2", "2026-12-10", "2026-12-20", "2026-12-09", 1, qty=D(3), amount=D("10.00")),
        paper("P2", "2", "2026-12-10", "2026-12-20", "2026-12-09", 2, qty=D(3), amount=D("10.00")),
        paper("P3", "3", "2026-12-10", "2026-12-20", "2026-12-12", 2, price=D("2.50"), tag=1,
              updated_at=ts("2026-12-15 08:00:00")),
        paper("P4", "1", "2026-11-01", "2026-12-01", "2026-12-14", 3, price=D("1.00"))])
    got = {(r.store_no, r.goods_id): r for r in C.active_discounts(papers, DAY).collect()}
    assert set(got) == {("0001", 1), ("0001", 2)}
    assert (got[("0001", 1)].paper_no, got[("0001", 1)].price) == ("P2", D("3.33"))
    assert (got[("0001", 2)].paper_no, got[("0001", 2)].price) == ("P3D", D("2.50"))
    # Over a range each day has its own: P3 holds on the day of its cancellation only, P2 ends on the 20th.
    later = {(r.biz_date.day, r.goods_id): r.paper_no for r in
             C.active_discounts(papers, DAY, day("2026-12-21")).collect()}
    assert (later[15, 2], later[16, 2], later[20, 1], later[21, 1]) == ("P3D", "P2", "P2", "P1")
    assert (21, 2) not in later


def test_rebates_post_once_per_paper(spark):
    # Made-up rebate rows: two lines of one paper, one already posted, one too old.
    rebates = frame(spark, "rebates", [
        {"paper_no": "R1", "store_no": "0001", "goods_id": 1, "vendor_id": 7, "contract_no": "C000007",
         "qty": D(2), "fee": D("3.00"), "tag": 0, "updated_at": ts("2026-12-14 10:00:00")},
        {"paper_no": "R1", "store_no": "0001", "goods_id": 1, "vendor_id": 7, "contract_no": "C000007",
         "qty": D(1), "fee": D("1.50"), "tag": 0, "updated_at": ts("2026-12-15 10:00:00")},
        {"paper_no": "R2", "store_no": "0001", "goods_id": 1, "vendor_id": 7, "contract_no": "C000007",
         "qty": D(1), "fee": D("9.00"), "tag": 16, "updated_at": ts("2026-12-14 10:00:00")},
        {"paper_no": "R3", "store_no": "0001", "goods_id": 1, "vendor_id": 7, "contract_no": "C000007",
         "qty": D(1), "fee": D("9.00"), "tag": 0, "updated_at": ts("2026-11-01 10:00:00")},
    ])
    goods = frame(spark, "goods", [{"goods_id": 1, "goods_type": "N", "sale_price": D(6), "sale_tax_pct": D(13),
                                    "tag": 0, "property": 0}])
    contracts = frame(spark, "contracts", [{"contract_no": "C000007", "vendor_id": 7, "mode": "4", "tag": 2}])
    sg = frame(spark, "store_goods", [{"store_no": "0001", "goods_id": 1}])
    rows = C.rebate_entries(C.rebate_sums(rebates, goods, contracts, sg, DAY)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.entry_type, r.qty1, r.amount1, r.net1, r.mode, r.tax) == ("31", D(-3), D("-4.50"), D("-3.98"), "4",
                                                                       D("1.13"))
    assert r.biz_date == dt.date(2026, 12, 15)


def test_promotion_sales_are_spread_by_receipt(spark):
    # Made-up paper over two goods; receipt 1 holds both of them, receipt 2 came before it ran.
    papers = frame(spark, "discounts", [
        {"paper_no": p, "dis_type": "1", "begin_date": day("2026-12-10"), "end_date": day("2026-12-12"), "tag": 2,
         "confirmed_date": day("2026-12-01"), "stores": ["0001", "0002"], "goods_id": g} for p, g in (("P1", 1), ("P1", 2), ("P2", 3))])
    receipts = frame(spark, "receipts", [
        {"receipt_id": r, "trade_date": day(d), "store_no": "0001", "pos_no": "001", "serial": r, "amount": D(0),
         "trade_type": 0, "trade_status": 2, "sent_at": ts(f"{d} 10:00:00")} for r, d in ((1, "2026-12-11"), (2, "2026-12-08"))])
    lines = frame(spark, "receipt_lines", [
        {"receipt_id": r, "item": i, "goods_id": g, "qty": D(1), "amount": D(a), "sale_price": D(a), "sent_at": ts("2026-12-11 10:00:00")}
        for r, i, g, a in ((1, 1, 1, 5), (1, 2, 2, 3), (1, 3, 1, 4), (2, 1, 1, 6))])
    result = S.promotion_result(papers, receipts, lines)
    got = {r.paper_no: tuple(r)[3:] for r in result.collect()}
    assert got == {"P1": (D(3), D(12), 1, D(1), D(6), 1.0), "P2": (D(0), D(0), 0, D(0), D(0), None)}
    # Offers, which grow with every store of a paper, are not held whole by each task, and no task of their join sums receipts.
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin.*\[store_no#\d+, goods_id#\d+L\]", plan)
    assert re.search(r"hashpartitioning\(paper_no#\d+, begin_date#\d+, end_date#\d+, receipt_id#\d+L, \d+\), REPARTITION_BY_NUM", plan)
