"""What a return run opens and keeps, on made-up return demand."""

from decimal import Decimal

from lotbook.operators import costing as C


def test_return_lot_holds_all_that_was_returned_into_it(spark):
    slices = spark.createDataFrame(
        [(1, 0, "0001", 7, 90, Decimal("2.000")), (2, 1, "0001", 7, 90, Decimal("3.000"))],
        "demand_id long, kind int, store_no string, goods_id long, lot_id long, qty decimal(14,3)").selectExpr(
        "*", "5L AS vendor_id", "'C000001' AS contract_no", "'1' AS mode", "CAST(1.5 AS decimal(14,4)) AS price",
        "CAST(1.13 AS decimal(8,5)) AS tax", "CAST(null AS string) AS bin_no", "false AS provisional")
    lot = C.return_lots(slices, "2026-12-31")
    after = C.lot_balances(lot.limit(0), C.lot_deltas(slices, direction=1), lot).collect()
    assert [(r.lot_id, r.lot_qty, r.available, r.amount) for r in after] == [
        (90, Decimal("5.000"), Decimal("5.000"), Decimal("7.50"))]
