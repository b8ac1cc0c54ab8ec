"""Store close: the stock identity holds, and a range of days equals the days closed one by one."""

import datetime as dt

from pyspark.sql import functions as F

from lotbook.plans import close_jobs

DAY = dt.date(2026, 12, 15)


def _balances(df, key):
    rows = {}
    for r in df.collect():
        k = tuple(getattr(r, c) for c in key)
        acc = rows.setdefault(k, {"open": [0, 0, 0], "close": [0, 0, 0], "flow": [0, 0, 0]})
        if r.entry_type == "01":
            acc["open"] = [a + b for a, b in zip(acc["open"], (r.qty1, r.amount1, r.net1))]
            acc["close"] = [a + b for a, b in zip(acc["close"], (r.qty2, r.amount2, r.net2))]
        elif r.entry_type in ("04", "06"):
            acc["flow"] = [a + b + c for a, b, c in zip(acc["flow"], (r.qty1, r.amount1, r.net1),
                                                        (r.qty2, r.amount2, r.net2) if r.entry_type == "04"
                                                        else (0, 0, 0))]
            if r.entry_type == "06":
                acc["flow"] = [a - b for a, b in zip(acc["flow"], (r.qty2, r.amount2, r.net2))]
        elif r.entry_type == "05":
            acc["flow"] = [a - b - c for a, b, c in zip(acc["flow"], (r.qty1, r.amount1, r.net1),
                                                        (r.qty2, r.amount2, r.net2))]
        elif r.entry_type == "07":
            acc["flow"] = [a + b + c for a, b, c in zip(acc["flow"], (r.qty1, r.amount1, r.net1),
                                                        (r.qty2, r.amount2, r.net2))]
        elif r.entry_type in ("02", "03"):
            acc["flow"] = [a - b for a, b in zip(acc["flow"], (r.qty1, r.amount2, r.net2))]
    return rows


def test_opening_plus_flows_equals_closing(spark, data_root):
    key = ["store_no", "contract_no", "goods_id", "tax"]
    ledger = close_jobs.store_daily_close(spark, f"{data_root}/sf0.01", DAY, closing="rollforward")
    # Memo entries (21 and up) do not move stock; the sale count in 02/03 slot 2 is not a flow.
    ledger = ledger.filter(F.col("entry_type") < "21")
    bad = [(k, v) for k, v in _balances(ledger, key).items()
           if [o + f for o, f in zip(v["open"], v["flow"])] != v["close"]]
    assert not bad, bad[:3]


def test_range_equals_days_closed_one_by_one(spark, data_root):
    tables = f"{data_root}/sf0.01"
    prev = DAY - dt.timedelta(days=1)
    both = close_jobs.ledger_backfill_range(spark, tables, first=prev, last=DAY)
    cols = both.columns
    rows = [tuple(r) for r in both.collect()]
    kind, amount = cols.index("entry_type"), cols.index("amount1")
    rebates = {}
    for day in (prev, DAY):
        one = [tuple(r) for r in close_jobs.store_daily_close(spark, tables, day, closing="rollforward").select(*cols).collect()]
        part = sorted((r for r in rows if r[0] == day and r[kind] != "31"), key=str)
        assert part == sorted((r for r in one if r[kind] != "31"), key=str)
        rebates[day] = sum(r[amount] for r in one if r[kind] == "31")
    # A close alone takes every rebate not yet posted; over a range each posts once.
    assert sum(r[amount] for r in rows if r[kind] == "31") == rebates[prev] != 0


def test_published_prior_day_opens_the_close(spark, data_root):
    import glob
    import os
    import shutil
    import tempfile

    from lotbook.operators import close as C

    src = f"{data_root}/sf0.01"
    work = tempfile.mkdtemp(prefix="lotbook-published-")
    try:
        for path in glob.glob(f"{src}/*.parquet"):
            os.symlink(path, os.path.join(work, os.path.basename(path)))
        prev = DAY - dt.timedelta(days=1)
        C.publish(close_jobs.store_daily_close(spark, src, prev, closing="rollforward"), f"{work}/ledger.parquet")
        opened = close_jobs.store_daily_close(spark, work, DAY, closing="rollforward")
        derived = close_jobs.store_daily_close(spark, src, DAY, closing="rollforward")
        assert sorted(map(tuple, opened.collect()), key=str) == sorted(map(tuple, derived.collect()), key=str)
    finally:
        shutil.rmtree(work)
