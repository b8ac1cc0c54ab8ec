"""At sf0.1, where inputs come from many shuffled partitions, every demand's slices add up to its need."""

from pyspark.sql import functions as F

from lotbook.operators import allocation as A
from lotbook.sources.tables import Tables


def test_slices_add_up_to_need_at_scale(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    slices = A.lot_allocate(t.demand, t.lots).checkpoint()
    need = A.open_sales(t.demand).select("demand_id", "need")
    got = slices.groupBy("demand_id").agg(F.sum("qty").alias("q")).join(need, "demand_id", "full_outer")
    assert got.filter(F.col("q").isNull() | F.col("need").isNull() | (F.col("q") != F.col("need"))).count() == 0
    per_lot = slices.filter(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(F.sum("qty").alias("used"))
    over = per_lot.join(t.lots.select("lot_id", "available"), "lot_id").filter(F.col("used") > F.col("available"))
    assert over.count() == 0


def test_allocation_does_not_depend_on_partitioning(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    runs = [sorted(tuple(r) for r in A.lot_allocate(t.demand, t.lots, partitions=n).collect()) for n in (2, 7, 40)]
    assert runs[0] == runs[1] == runs[2]
