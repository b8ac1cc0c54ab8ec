"""Running totals stay exact when a group spans several pieces and some pieces are empty."""

import random

from pyspark.sql import functions as F

from lotbook.operators.scan import prefix_sums


def test_prefix_sums_match_a_plain_running_sum(spark):
    rng = random.Random(7)
    # One hot group holding most rows, a few small ones, and ties broken by a unique id.
    rows = [("hot" if rng.random() < 0.7 else f"g{rng.randrange(5)}", i, rng.randrange(1, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    for parts in (3, 8, 64):  # 64 pieces for 400 rows over 6 groups leaves pieces empty
        got = {r.id: r.run for r in prefix_sums(df, ["g"], [F.col("id")], {"run": F.col("v")}, parts).collect()}
        want, acc = {}, {}
        for g, i, v in sorted(rows, key=lambda r: (r[0], r[1])):
            acc[g] = acc.get(g, 0) + v
            want[i] = acc[g]
        assert got == want, parts


def test_prefix_sums_with_null_group_keys(spark):
    rows = [(None if i % 3 else "a", i, 1) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = {r.id: r.run for r in prefix_sums(df, ["g"], [F.col("id")], {"run": F.col("v")}, 16).collect()}
    nulls = sorted(i for g, i, _ in rows if g is None)
    assert [got[i] for i in nulls] == list(range(1, len(nulls) + 1))
