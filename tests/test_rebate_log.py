"""Each made-up rebate is posted by one close, however often closes run."""

import datetime as dt

from lotbook.operators import close as C
from lotbook.plans import close_jobs
from lotbook.sources.tables import Tables

from .rows import D, day, ts, write_tables


def _rebate(rebate_id, updated, tag=0, goods_id=1):
    return {"rebate_id": rebate_id, "paper_no": "R1", "store_no": "0001", "goods_id": goods_id, "vendor_id": 7, "contract_no": "C1",
            "qty": D(1), "fee": D(rebate_id), "tag": tag, "updated_at": ts(f"{updated}T12:00:00+00:00")}


def test_three_closes_post_each_rebate_once(spark):
    root = write_tables(spark, {
        "goods": [{"goods_id": 1, "goods_no": "1", "goods_type": "N", "tag": 0, "property": 0, "sale_price": D(5), "sale_tax_pct": D(13)}],
        "contracts": [], "store_goods": [],
        "rebates": [_rebate(1, "2026-12-09"), _rebate(2, "2026-12-10"), _rebate(4, "2026-12-12"), _rebate(8, "2026-12-10", tag=16),
                    _rebate(16, "2026-11-20"), _rebate(32, "2026-12-10", goods_id=99)]})
    log, t = f"{root}/rebate_log.parquet", Tables(spark, root)

    def posted(on):
        """What the close of the day posts by the log as it stands."""
        now = Tables(spark, root)
        sums = C.rebate_sums(C.not_posted_elsewhere(now.get("rebates"), now.get("rebate_log"), on), now.goods, now.contracts, now.store_goods, on)
        return -sum(r.amount for r in sums.collect())

    first = day("2026-12-10")
    assert posted(first) == 1 + 2 + 4
    for k in range(3):
        flagged = close_jobs.post_rebates(spark, root, log, first + dt.timedelta(days=k))
        assert {r.rebate_id for r in flagged.collect() if r.tag & 16} == {1, 2, 4, 8}
        assert flagged.count() == t.get("rebates").count()
    assert (posted(first), posted(first + dt.timedelta(days=1)), posted(first + dt.timedelta(days=2))) == (7, 0, 0)
    close_jobs.post_rebates(spark, root, log, first)
    assert spark.read.parquet(log).count() == 3 and posted(first) == 7
