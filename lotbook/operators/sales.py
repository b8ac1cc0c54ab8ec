"""What was sold with what, under which promotion, from which lot, and how long stock lasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotbook.functions.codes import code
from lotbook.functions.money import MONEY, QTY, div, value
from lotbook.operators import ledger as L
from lotbook.operators.intake import COMPLETED, SALE_TRADE_TYPES, distinct_lines, distinct_receipts
from lotbook.operators.stock import lot_balance

# Movement types that change a store's stock.
STOCK_TYPES = ("2", "3", "4", "5", "6", "7", "8", "10")
SHORT_DAYS, SLOW_DAYS = 7, 90
CLOSE_HOUR = 6      # UTC hour of the next day at which a day is closed


def basket_pairs(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """How often each pair of goods shares a completed sale receipt, with confidence and lift.

    A basket is the set of goods sold on a receipt, whatever the quantity. Pairs
    are formed inside a basket, so lines are shuffled once, by receipt.
    """
    r = receipts.filter((F.col("trade_type") == 0) & (F.col("trade_status") == COMPLETED)).select("receipt_id")
    baskets = (lines.filter("qty > 0").select("receipt_id", "goods_id").join(r, "receipt_id", "left_semi")
               .groupBy("receipt_id").agg(F.sort_array(F.collect_set("goods_id")).alias("goods")))
    pairs = baskets.select(F.explode(F.expr(
        "flatten(transform(goods, (a, i) -> transform(slice(goods, i + 2, size(goods)), b -> struct(a AS a, b AS b))))"
    )).alias("p")).groupBy(F.col("p.a").alias("goods_a"), F.col("p.b").alias("goods_b")).agg(
        F.count(F.lit(1)).alias("baskets"))
    each = baskets.select(F.explode("goods").alias("goods_id")).groupBy("goods_id").agg(F.count(F.lit(1)).alias("n"))
    a = each.select(F.col("goods_id").alias("goods_a"), F.col("n").alias("_a"))
    b = each.select(F.col("goods_id").alias("goods_b"), F.col("n").alias("_b"))
    n = F.lit(baskets.count())
    return pairs.join(a, "goods_a").join(b, "goods_b").select(
        "goods_a", "goods_b", "baskets", (F.col("baskets") / F.col("_a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("_b")).alias("confidence_ba"),
        (F.col("baskets").cast("double") * n / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


def _store_stock_movements(movements: DataFrame, stores: DataFrame) -> DataFrame:
    m = movements.filter((F.col("kind") < 2) & F.col("move_type").isin(*STOCK_TYPES))
    return m.withColumn("store_no", code("store_no")).join(L.dc_sites(stores, live_only=False), "store_no", "left_anti")


def stock_turnover(movements: DataFrame, lots: DataFrame, stores: DataFrame, first, last) -> DataFrame:
    """Days of stock per store and goods over [first, last]: the sum of daily closings by what was sold.

    Closings are counted back from today's lots, so a movement is missing from
    the closing of every day before its own. Counting those days per movement
    sums all closings in one aggregation, without a row per day.
    """
    first, last = L.as_date(first), L.as_date(last)
    n = (last - first).days + 1
    day = F.col("biz_date")
    before = F.least(F.greatest(F.date_diff(day, F.lit(first)), F.lit(0)), F.lit(n))
    sold = F.col("move_type").isin("3", "10") & (day >= F.lit(first)) & (day <= F.lit(last))
    none = F.lit(0).cast(QTY)
    moved = _store_stock_movements(movements, stores).select(
        "store_no", "goods_id", F.when(day > F.lit(last), -F.col("qty")).otherwise(none).alias("closing"),
        (-F.col("qty") * before).alias("closings"), F.when(sold, -F.col("qty")).otherwise(none).alias("sold"))
    held = lots.withColumn("store_no", code("store_no")).join(
        L.dc_sites(stores, live_only=False), "store_no", "left_anti").select(
        "store_no", "goods_id", lot_balance().alias("closing"), (lot_balance() * n).alias("closings"), none.alias("sold"))
    x = moved.unionByName(held).groupBy("store_no", "goods_id").agg(
        F.sum("closing").cast(QTY).alias("closing_qty"), F.sum("sold").cast(QTY).alias("sold_qty"),
        F.sum("closings").cast("decimal(20,3)").alias("_closings"))
    days = F.when(F.col("sold_qty") > 0, F.round(div(F.col("_closings"), F.col("sold_qty")), 1).cast("decimal(18,1)"))
    x = x.withColumn("stock_days", days)
    short = (F.col("sold_qty") > 0) & ((F.col("closing_qty") <= 0) | (F.col("stock_days") < SHORT_DAYS))
    slow = (F.col("closing_qty") > 0) & (F.col("stock_days").isNull() | (F.col("stock_days") > SLOW_DAYS))
    return x.select("store_no", "goods_id", "closing_qty", "sold_qty", "stock_days",
                    F.when(short, "short").when(slow, "slow").otherwise("ok").alias("flag"))


def lot_recall_trace(movements: DataFrame, demand: DataFrame, receipts: DataFrame) -> DataFrame:
    """The receipts and member cards that got each lot's goods, with the quantity (returns lower it).

    A sale's demand names its receipt by a ten-digit paper number: POS, serial
    and item. Sales whose receipt can't be found stay, in one row per lot
    without a receipt, so that a lot's rows add up to what it sold.
    """
    m = movements.filter(F.col("move_type").isin("3", "10") & (F.col("kind") < 2) & (F.col("lot_id") != 0))
    m = m.groupBy("lot_id", "demand_id").agg((-F.sum("qty")).alias("qty"))
    paper = code("paper_no")
    d = demand.filter(paper.rlike(r"^[0-9]{10}\z")).select(
        "demand_id", code("store_no").alias("store_no"), "trade_date", F.substring(paper, 1, 3).alias("pos_no"),
        F.substring(paper, 4, 4).cast("int").alias("serial"), F.substring(paper, 8, 3).cast("int").alias("item"))
    natural = ["store_no", "trade_date", "pos_no", "serial"]
    card = code("card_no")
    r = receipts.select("receipt_id", code("store_no").alias("store_no"), "trade_date", code("pos_no").alias("pos_no"),
                        "serial", F.when(F.trim(card) != "", card).alias("card_no"))
    r = r.groupBy(*natural).agg(F.min(F.struct("receipt_id", "card_no")).alias("_r"))
    sold = d.join(r, natural).select("demand_id", "_r.receipt_id", "item", "store_no", "trade_date", "_r.card_no")
    key = ["lot_id", "receipt_id", "item", "store_no", "trade_date", "card_no"]
    return m.join(sold, "demand_id", "left").groupBy(*key).agg(F.sum("qty").cast(QTY).alias("qty"))


def promotion_result(discounts: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales of each promotion's goods in its stores while it ran, against as many days before.

    Sales are summed per paper and receipt first, which counts receipts without
    a distinct count, and then per paper, which keeps a long promotion from
    filling one task.
    """
    paper = ["paper_no", "begin_date", "end_date"]
    p = discounts.filter(F.col("tag").bitwiseAND(3) == 2).withColumn("paper_no", code("paper_no"))
    offers = p.select(*paper, "goods_id", F.explode(F.transform("stores", code)).alias("store_no")).distinct()
    r = distinct_receipts(receipts, F.col("trade_type").isin(*SALE_TRADE_TYPES) & (F.col("trade_status") == COMPLETED))
    sales = distinct_lines(lines).select("receipt_id", "goods_id", "qty", "amount").join(
        r.select("receipt_id", code("store_no").alias("store_no"), "trade_date"), "receipt_id")
    span = F.date_diff("end_date", "begin_date") + 1
    # The size of offers is estimated without their lists of stores, so they would be taken for small enough to broadcast.
    x = sales.join(offers.hint("merge"), ["store_no", "goods_id"]).filter(
        (F.col("trade_date") <= F.col("end_date")) & (F.col("trade_date") >= F.date_sub("begin_date", span)))
    during = F.col("trade_date") >= F.col("begin_date")
    # Goods of one receipt come from different tasks of the join. Summing there would save no rows and hold
    # every paper's receipts in memory, so rows are dealt by receipt before they are summed.
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = x.select(*paper, "receipt_id", during.alias("_during"), "qty", "amount").repartition(n, *paper, "receipt_id").groupBy(
        *paper, "receipt_id", "_during").agg(F.sum("qty").alias("qty"), F.sum("amount").alias("amount"))

    def total(c: str, when: Column, kind) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0)).cast(kind)

    sold = x.groupBy(*paper).agg(
        total("qty", F.col("_during"), QTY).alias("during_qty"),
        total("amount", F.col("_during"), MONEY).alias("during_amount"),
        F.count(F.when(F.col("_during"), 1)).alias("during_receipts"),
        total("qty", ~F.col("_during"), QTY).alias("before_qty"),
        total("amount", ~F.col("_during"), MONEY).alias("before_amount"))
    sums = p.select(*paper).distinct().join(sold, paper, "left").fillna(0, subset=sold.columns[len(paper):])
    uplift = F.col("during_amount").cast("double") / F.col("before_amount").cast("double") - 1
    return sums.withColumn("uplift", F.when(F.col("before_amount") > 0, uplift))


def late_movement_restatement(movements: DataFrame, stores: DataFrame, last) -> DataFrame:
    """What late movements change in the closing of their day and of every later one, up to ``last``.

    A day is closed at 06:00 UTC of the next one; movements booked on it from
    then on are late. Each difference is carried to the day before the key's
    next late movement, so only days that differ become rows.
    """
    last = L.as_date(last)
    closed = F.col("biz_date").cast("timestamp") + F.make_dt_interval(F.lit(1), F.lit(CLOSE_HOUR))
    m = _store_stock_movements(movements.filter((F.col("created_at") >= closed) & (F.col("biz_date") <= F.lit(last))), stores)
    key = ["store_no", "goods_id"]
    g = m.groupBy("biz_date", *key).agg(F.sum("qty").cast(QTY).alias("day_qty"),
                                        F.sum(value("qty", "price")).cast(MONEY).alias("day_value"))
    days = Window.partitionBy(*key).orderBy("biz_date")       # at most one row per late day
    g = g.withColumns({"closing_qty": F.sum("day_qty").over(days).cast(QTY),
                       "closing_value": F.sum("day_value").over(days).cast(MONEY),
                       "_until": F.coalesce(F.date_sub(F.lead("biz_date").over(days), 1), F.lit(last)), "_late": F.col("biz_date")})
    x = g.withColumn("biz_date", F.explode(F.sequence("_late", "_until")))
    own = F.col("biz_date") == F.col("_late")
    x = x.withColumns({"day_qty": F.when(own, F.col("day_qty")).otherwise(0).cast(QTY),
                       "day_value": F.when(own, F.col("day_value")).otherwise(0).cast(MONEY)})
    amounts = ["day_qty", "day_value", "closing_qty", "closing_value"]
    return x.filter(" OR ".join(f"{c} <> 0" for c in amounts)).select("biz_date", *key, *amounts)
