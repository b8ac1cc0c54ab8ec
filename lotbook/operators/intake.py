"""Point-of-sale intake: select receipts, clean lines, cost concessions, queue demand.

Receipts and lines are joined on ``receipt_id``. Both sides are hash
partitioned on that column once, so de-duplication and the join share one
shuffle per table; no receipt is large, so the key cannot skew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.codes import (BUNDLE_MARKER_MEMO, GOODS_DUAL_MEASURE, bit_set,
                                     code)
from lotbook.functions.money import MONEY, QTY, RATIO, TAX, UNIT_COST, r2

SALE_TRADE_TYPES = (0, 2)
COMPLETED = 2
DUAL_MEASURE_TYPES = ("S", "P", "Q")
CONCESSION_MODES = ("2", "3")
LOOK_BACK_MONTHS = 2


def distinct_receipts(receipts: DataFrame, where: Column | None = None) -> DataFrame:
    """Receipt headers once each: a header sent twice arrives as an identical row.

    ``where`` filters before de-duplicating, which keeps the filter at the
    scan (repeated headers are identical, so filtering first changes nothing).
    """
    if where is not None:
        receipts = receipts.filter(where)
    return receipts.repartition("receipt_id").dropDuplicates(["receipt_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Receipt lines once each (identical repeats collapse on their key)."""
    return lines.repartition("receipt_id").dropDuplicates(["receipt_id", "item"])


def completed_sales(receipts: DataFrame) -> DataFrame:
    """Completed sale and return-sale receipts, each once."""
    return distinct_receipts(receipts, F.col("trade_type").isin(*SALE_TRADE_TYPES) & (F.col("trade_status") == COMPLETED))


def _day(day) -> Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day)))


def in_look_back(trade_date: Column, day: Column) -> Column:
    """Traded within [day - 2 calendar months, day + 1 day)."""
    return (trade_date >= F.add_months(day, -LOOK_BACK_MONTHS)) & (trade_date < F.date_add(day, 1))


def unprocessed_condition(day: Column, excluded_types: list[int] | None = None) -> Column:
    cond = (F.col("processed_date").isNull()
            & F.coalesce(F.trim(F.col("processed_stamp")) == "", F.lit(True))
            & in_look_back(F.col("trade_date"), day))
    if excluded_types:
        keep = [t for t in excluded_types if t not in (0, 2)]
        if keep:
            cond = cond & ~F.col("trade_type").isin(*keep)
    return cond


def pos_unprocessed(receipts: DataFrame, day, store: str = "",
                    excluded_types: list[int] | None = None) -> DataFrame:
    """Receipts awaiting intake on ``day``: never processed, stamp empty, in the look-back.

    ``store`` limits the selection to one store; ``''`` takes all stores.
    ``excluded_types`` are trade types the back office lists as not for intake;
    sale (0) and return sale (2) are always kept.
    """
    r = distinct_receipts(receipts).withColumn("store_no", code("store_no"))
    r = r.filter(unprocessed_condition(_day(day), excluded_types))
    if store:
        r = r.filter(F.col("store_no") == store.rstrip())
    return r


def dual_measure(lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Weighable goods sold by the piece carry their weight as the quantity.

    A line converts when its goods are of type S, P or Q with the dual-measure
    property, 0.1 <= weight <= 30, the count is whole and no original count is
    stored yet; the count moves to ``original_qty``.
    """
    g = goods.select("goods_id", F.col("goods_type").alias("_gt"),
                     F.col("property").alias("_prop")).dropDuplicates(["goods_id"])
    x = lines.join(g, "goods_id", "left")
    convert = (F.col("_gt").isin(*DUAL_MEASURE_TYPES) & bit_set("_prop", GOODS_DUAL_MEASURE)
               & (F.col("weight") >= F.lit(0.1).cast(QTY)) & (F.col("weight") <= F.lit(30).cast(QTY))
               & (F.col("qty") == F.floor(F.col("qty"))) & F.col("original_qty").isNull())
    x = x.withColumn("_convert", F.coalesce(convert, F.lit(False)))
    return (x.withColumn("original_qty", F.when(F.col("_convert"), F.col("qty"))
                         .otherwise(F.col("original_qty")).cast(QTY))
             .withColumn("qty", F.when(F.col("_convert"), F.col("weight")).otherwise(F.col("qty")).cast(QTY))
             .drop("_gt", "_prop", "_convert"))


def valid_lines(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of completed sale receipts with the receipt's store, POS, serial and card."""
    r = completed_sales(receipts).select(
        "receipt_id", "trade_date", code("store_no").alias("store_no"),
        code("pos_no").alias("pos_no"), "serial", "card_no", F.col("tag").alias("receipt_tag"),
        F.col("processed_date").alias("receipt_processed_date"), F.col("sent_at").alias("receipt_sent_at"))
    return distinct_lines(lines).join(r, "receipt_id", "inner")


def pos_valid_lines(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Costing input: each line once, with the member card; mode starts as outright ('1')."""
    return (valid_lines(receipts, lines)
            .select("receipt_id", "item", "goods_id", "qty", "amount", "card_no",
                    F.lit("1").alias("mode")))


def line_category(lines: DataFrame, receipts: DataFrame, goods: DataFrame,
                  stores: DataFrame, store_goods: DataFrame) -> DataFrame:
    """Sales category: the counter group in counter-managed ('E') stores, else the goods'."""
    r = distinct_receipts(receipts).select("receipt_id", code("store_no").alias("store_no"))
    s = stores.select(code("store_no").alias("store_no"), "business_type").dropDuplicates(["store_no"])
    g = goods.select("goods_id", F.col("category_no").alias("_goods_cat")).dropDuplicates(["goods_id"])
    sg = (store_goods.select(code("store_no").alias("store_no"), "goods_id", F.col("org_no").alias("_org"))
          .dropDuplicates(["store_no", "goods_id"]))
    x = (lines.join(r, "receipt_id", "left").join(s, "store_no", "left")
         .join(g, "goods_id", "left").join(sg, ["store_no", "goods_id"], "left"))
    return x.withColumn("category_no", F.when(F.col("business_type") == "E", code("_org"))
                        .otherwise(code("_goods_cat"))).drop("_org", "_goods_cat", "business_type")


def pos_category(receipts, lines, goods, stores, store_goods) -> DataFrame:
    return (line_category(distinct_lines(lines), receipts, goods, stores, store_goods)
            .select("receipt_id", "item", "category_no"))


def main_vendor_terms(store_goods: DataFrame, vendor_terms: DataFrame) -> DataFrame:
    """The supply terms of each carried goods' main vendor, one row per store and goods."""
    sg = (store_goods.select(code("store_no").alias("store_no"), "goods_id", "main_vendor_id")
          .dropDuplicates(["store_no", "goods_id"]))
    vt = (vendor_terms.select(code("store_no").alias("store_no"), "goods_id", "vendor_id",
                              code("contract_no").alias("contract_no"), "mode", "real_pct",
                              "nominal_pct", "tax")
          .dropDuplicates(["store_no", "goods_id", "vendor_id"]))
    return sg.join(vt, (sg.store_no == vt.store_no) & (sg.goods_id == vt.goods_id)
                   & (sg.main_vendor_id == vt.vendor_id), "inner").select(
        sg.store_no, sg.goods_id, vt.vendor_id, vt.contract_no, vt.mode, vt.real_pct, vt.tax)


def commission_cost(amount: Column, pct: Column) -> Column:
    """Cost of a commission sale: amount x (1 - pct / 100), to the cent."""
    return r2(amount * (F.lit(1) - pct / F.lit(100)))


def split_concessions(lines: DataFrame, store_goods: DataFrame,
                      vendor_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into concession / counter sales (mode 2 or 3) and the rest.

    Concession lines are costed by commission and never touch stock; the
    rest go on to lot costing. Both outputs keep every input column.
    """
    terms = main_vendor_terms(store_goods, vendor_terms).select(
        "store_no", "goods_id", F.col("vendor_id").alias("_cv"), F.col("contract_no").alias("_cc"),
        F.col("mode").alias("_cm"), F.col("real_pct").alias("_cr"))
    x = lines.join(terms, ["store_no", "goods_id"], "left")
    is_concession = F.coalesce(F.col("_cm").isin(*CONCESSION_MODES), F.lit(False))
    concessions = x.filter(is_concession)
    others = x.filter(~is_concession).drop("_cv", "_cc", "_cm", "_cr")
    return concessions, others


def concession_cost_lines(concessions: DataFrame) -> DataFrame:
    return concessions.select(
        "receipt_id", "item", F.lit(1).alias("sort"), F.col("_cv").alias("vendor_id"),
        F.col("_cc").alias("contract_no"), F.col("_cm").alias("mode"),
        F.col("_cr").cast(RATIO).alias("ratio"), F.col("amount").cast(MONEY).alias("amount"),
        commission_cost(F.col("amount"), F.col("_cr")).alias("cost"))


def concession_cost(receipts, lines, store_goods, vendor_terms) -> DataFrame:
    """Concession and counter sales costed by the main vendor's real commission."""
    conc, _ = split_concessions(valid_lines(receipts, lines), store_goods, vendor_terms)
    return concession_cost_lines(conc)


def live_bundles(goods: DataFrame, goods_parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bundle goods with a live component, bundle goods without one)."""
    bundles = goods.filter(F.col("goods_type") == "C").select("goods_id").distinct()
    live = goods_parts.filter((F.col("part_kind") == "bundle") & (F.col("tag") == 0)).select("goods_id")
    return (bundles.join(live, "goods_id", "left_semi"), bundles.join(live, "goods_id", "left_anti"))


def bundle_marker_lines(lines: DataFrame, goods: DataFrame, goods_parts: DataFrame) -> DataFrame:
    """A zero-cost marker cost line (sort 0, mode 5) for each sold bundle with a live component."""
    with_parts, _ = live_bundles(goods, goods_parts)
    return lines.join(with_parts, "goods_id", "left_semi").select(
        "receipt_id", "item", F.lit(0).alias("sort"), F.col("amount").cast(MONEY).alias("amount"),
        F.lit(0).cast(MONEY).alias("cost"), F.lit(0).cast("bigint").alias("vendor_id"),
        F.lit(1).cast(TAX).alias("tax"), F.lit("5").alias("mode"), F.lit(BUNDLE_MARKER_MEMO).alias("memo"))


def bundle_marker(receipts, lines, goods, goods_parts) -> DataFrame:
    return bundle_marker_lines(valid_lines(receipts, lines), goods, goods_parts)


def check_bundles(receipts, lines, goods, goods_parts) -> DataFrame:
    """Violations: sold bundle lines whose bundle has no live component."""
    _, without = live_bundles(goods, goods_parts)
    return valid_lines(receipts, lines).join(without, "goods_id", "left_semi").select(
        "receipt_id", "item", "goods_id")


def paper_number(pos_no: Column, serial: Column, item: Column) -> Column:
    """POS (3) + serial (4) + item (3) digits: the paper number of POS demand."""
    return F.concat(pos_no, F.format_string("%04d", serial), F.format_string("%03d", item))


def route_demand(lines: DataFrame) -> DataFrame:
    """Signed demand of each line: '10' return when it gives stock back, else '3' sale.

    Quantity and amount flip to the stock sign (sales negative). Lines with
    neither quantity nor amount are price corrections and are dropped.
    """
    x = lines.filter(~((F.col("qty") == 0) & (F.col("amount") == 0)))
    is_return = (F.col("qty") < 0) | ((F.col("qty") == 0) & (F.col("amount") < 0))
    return (x.withColumn("move_type", F.when(is_return, F.lit("10")).otherwise(F.lit("3")))
             .withColumn("qty", (-F.col("qty")).cast(QTY))
             .withColumn("amount", (-F.col("amount")).cast(MONEY))
             .withColumn("paper_no", paper_number(F.col("pos_no"), F.col("serial"), F.col("item"))))


def pos_route_demand(receipts, lines) -> DataFrame:
    return route_demand(valid_lines(receipts, lines)).select(
        "receipt_id", "item", "store_no", "goods_id", "move_type", "qty", "amount", "paper_no")


def mark_processed(receipts: DataFrame, lines: DataFrame, day,
                   excluded_types: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Stamp ``day`` on every receipt selected for intake and on all its lines.

    Lines of a selected receipt are stamped even when validation later
    rejects them, so they are not selected again. Other rows are unchanged,
    and a second run stamps nothing new because stamped receipts no longer
    qualify.
    """
    d = _day(day)
    r = distinct_receipts(receipts)
    selected = unprocessed_condition(d, excluded_types)
    r = r.withColumn("_sel", selected).withColumn(
        "processed_date", F.when(F.col("_sel"), d).otherwise(F.col("processed_date")))
    keys = r.filter("_sel").select("receipt_id", F.lit(True).alias("_hit"))
    out_lines = (distinct_lines(lines).join(keys, "receipt_id", "left")
                 .withColumn("processed_date", F.when(F.col("_hit"), d).otherwise(F.col("processed_date")))
                 .drop("_hit"))
    return r.drop("_sel"), out_lines


def pos_mark_processed(receipts, lines, day) -> DataFrame:
    r, _ = mark_processed(receipts, lines, day)
    return r.select("receipt_id", "processed_date")


PAPER_PATTERN = r"^[0-9]{10}$"


def demand_enrich(demand: DataFrame, receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Decode each POS demand's paper number and attach its line's price, discount, clerk, card.

    Demand whose paper does not decode, or names no receipt line, gets nulls;
    nothing carries over from another row.
    """
    d = demand.withColumn("_store", code("store_no")).withColumn(
        "_ok", F.coalesce(F.col("paper_no").rlike(PAPER_PATTERN), F.lit(False)))
    d = (d.withColumn("_pos", F.when(F.col("_ok"), F.substring("paper_no", 1, 3)))
          .withColumn("_serial", F.when(F.col("_ok"), F.substring("paper_no", 4, 4).cast("int")))
          .withColumn("_item", F.when(F.col("_ok"), F.substring("paper_no", 8, 3).cast("int"))))
    r = (distinct_receipts(receipts)
         .select("receipt_id", code("store_no").alias("_store"), F.col("trade_date").alias("_td"),
                 code("pos_no").alias("_pos"), F.col("serial").alias("_serial"), "card_no")
         .dropDuplicates(["_store", "_td", "_pos", "_serial"]))
    ln = distinct_lines(lines).select("receipt_id", F.col("item").alias("_item"),
                                      F.col("sale_price").alias("_price"), "discount", "clerk_no")
    rl = r.join(ln, "receipt_id", "inner").drop("receipt_id")
    x = d.join(rl, (d._store == rl._store) & (d.trade_date == rl._td) & (d._pos == rl._pos)
               & (d._serial == rl._serial) & (d._item == rl._item), "left")
    return x.select("demand_id", r2(F.col("_price")).alias("sale_price"),
                    F.col("discount").cast(MONEY).alias("discount"),
                    code("clerk_no").alias("clerk_no"), F.col("card_no"))


def intake_backlog(receipts: DataFrame, day) -> DataFrame:
    """Receipts still waiting for intake per store and trade day, with value and age."""
    d = _day(day)
    r = (distinct_receipts(receipts).withColumn("store_no", code("store_no"))
         .filter(F.col("processed_date").isNull() & F.col("trade_type").isin(*SALE_TRADE_TYPES)
                 & (F.col("trade_status") == COMPLETED)))
    return r.groupBy("store_no", "trade_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("amount").cast(MONEY).alias("amount"),
        F.min("sent_at").alias("oldest_sent_at")).withColumn(
        "out_of_window", F.col("trade_date") < F.add_months(d, -LOOK_BACK_MONTHS))


def late_receipts(receipts: DataFrame) -> DataFrame:
    """Receipts that reached the back office after their trade day, with the delay in days."""
    r = distinct_receipts(receipts).withColumn("_arrived", F.to_date(F.col("sent_at")))
    return r.filter(F.col("_arrived") > F.col("trade_date")).select(
        "receipt_id", code("store_no").alias("store_no"), "trade_date",
        F.datediff("_arrived", "trade_date").alias("delay_days"))


# ---------------------------------------------------------------- intake runs

def intake_selection(receipts: DataFrame, book_date: Column) -> DataFrame:
    """Receipts an intake takes on ``book_date``: never processed, completed sale or return
    sale, traded within the two-month look-back. Each once, codes trimmed."""
    return (distinct_receipts(receipts)
            .filter(F.col("processed_date").isNull() & F.col("trade_type").isin(*SALE_TRADE_TYPES)
                    & (F.col("trade_status") == COMPLETED) & in_look_back(F.col("trade_date"), book_date))
            .select("receipt_id", "trade_date", code("store_no").alias("store_no"),
                    code("pos_no").alias("pos_no"), "serial", "card_no", "sent_at"))


def intake_lines(selected: DataFrame, lines: DataFrame, goods: DataFrame, store_goods: DataFrame,
                 vendor_terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stock lines, concession lines) of the selected receipts, weights fixed.

    ``selected`` carries the receipt columns the demand needs; ``lines`` must
    already hold each line once.
    """
    x = lines.drop("sent_at", "processed_date").join(selected, "receipt_id", "inner")
    x = dual_measure(x, goods)
    concessions, stock = split_concessions(x, store_goods, vendor_terms)
    return stock, concessions


DEMAND_COLUMNS = ["receipt_id", "item", "book_date", "store_no", "goods_id", "move_type", "qty",
                  "amount", "paper_no"]


def queue_demand(stock_lines: DataFrame) -> DataFrame:
    """Sale and return demand of stock lines, booked on their ``book_date`` column."""
    return route_demand(stock_lines).select(*DEMAND_COLUMNS)


class IntakeCheckError(RuntimeError):
    """Sold bundles without a live component stop an intake run before it writes anything."""


def intake_run(receipts: DataFrame, lines: DataFrame, goods: DataFrame, store_goods: DataFrame,
               vendor_terms: DataFrame, goods_parts: DataFrame, day,
               stamped: DataFrame | None = None) -> dict[str, DataFrame]:
    """One business day's POS intake as frames: demand, cost lines, violations, stamps.

    ``stamped`` holds (receipt_id, processed_date) stamps written by earlier
    runs; receipts stamped on another day are not taken again, while those
    stamped on ``day`` itself are, so rerunning a day reproduces it.
    Returned frames:

    - ``demand``: sale and return demand of the stock lines, booked on ``day``;
    - ``cost_lines``: concession lines costed by commission (sort 1) and
      marker lines of sold bundles (sort 0), dated ``day``;
    - ``violations``: sold bundle lines whose bundle has no live component;
    - ``receipt_stamps`` and ``line_stamps``: ``day`` on every receipt the
      run selected and on all of its lines, even lines it rejected.
    """
    d = _day(day)
    if stamped is not None:
        earlier = stamped.filter(F.col("processed_date") != d).select("receipt_id")
        receipts = receipts.join(earlier, "receipt_id", "left_anti")
    receipts = receipts.filter(F.coalesce(F.trim("processed_stamp") == "", F.lit(True)))
    sel = intake_selection(receipts, d).withColumn("book_date", d)
    ln = distinct_lines(lines)
    stock, conc = intake_lines(sel.drop("sent_at"), ln, goods, store_goods, vendor_terms)
    valid = ln.drop("sent_at", "processed_date").join(sel.select("receipt_id"), "receipt_id", "inner")
    markers = bundle_marker_lines(valid, goods, goods_parts)
    costed = concession_cost_lines(conc)
    cost_lines = costed.unionByName(markers, allowMissingColumns=True).withColumn("biz_date", d)
    _, without = live_bundles(goods, goods_parts)
    violations = valid.join(without, "goods_id", "left_semi").select("receipt_id", "item", "goods_id")
    picked = distinct_receipts(receipts, F.col("processed_date").isNull() & in_look_back(F.col("trade_date"), d)).select("receipt_id")
    return {
        "demand": queue_demand(stock),
        "cost_lines": cost_lines,
        "violations": violations,
        "receipt_stamps": picked.withColumn("processed_date", d),
        "line_stamps": ln.join(picked, "receipt_id", "left_semi").select(
            "receipt_id", "item", d.alias("processed_date")),
    }


def write_intake_run(run: dict[str, DataFrame], out_dir: str, strict: bool = True) -> None:
    """Write an intake run under ``out_dir``, replacing only that day's partitions.

    With ``strict`` a sold bundle without a live component raises
    :class:`IntakeCheckError` and nothing is written. Each table is written
    with dynamic partition overwrite on its date, so a rerun of a day
    replaces what the day wrote before and never appends twice.
    """
    if strict and run["violations"].limit(1).count():
        sample = [tuple(r) for r in run["violations"].limit(5).collect()]
        raise IntakeCheckError(f"sold bundles without a live component, e.g. {sample}")
    targets = {"demand": "book_date", "cost_lines": "biz_date",
               "receipt_stamps": "processed_date", "line_stamps": "processed_date"}
    for name, part in targets.items():
        (run[name].write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(part).parquet(f"{out_dir.rstrip('/')}/{name}"))


# ---------------------------------------------------------------- raw ingest

INGEST_COLUMNS = ["receipt_id", "item", "trade_date", "store_no", "pos_no", "goods_id", "qty",
                  "amount", "discount"]


def receipt_ingest(receipts: DataFrame, lines: DataFrame, goods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean lines, quarantined lines) from raw receipt headers and lines.

    Each line once, with the receipt's trade day, store and POS. A line whose
    receipt is missing or whose goods id is unknown goes to quarantine with
    its reasons instead.
    """
    r = distinct_receipts(receipts).select(
        "receipt_id", "trade_date", code("store_no").alias("store_no"), code("pos_no").alias("pos_no"),
        F.lit(True).alias("_has_receipt"))
    g = goods.select("goods_id", F.lit(True).alias("_known_goods")).dropDuplicates(["goods_id"])
    x = distinct_lines(lines).join(r, "receipt_id", "left").join(g, "goods_id", "left")
    ok = F.col("_has_receipt").isNotNull() & F.col("_known_goods").isNotNull()
    clean = x.filter(ok).select(*INGEST_COLUMNS)
    reason = F.concat_ws("; ", F.when(F.col("_has_receipt").isNull(), F.lit("unknown receipt")),
                         F.when(F.col("_known_goods").isNull(), F.lit("unknown goods")))
    bad = x.filter(~ok).select("receipt_id", "item", "goods_id", "qty", "amount", "discount",
                               "sent_at", reason.alias("reason"))
    return clean, bad


def write_receipt_ingest(clean: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Replace the clean lines (partitioned by trade day) and the quarantine under ``out_dir``."""
    root = out_dir.rstrip("/")
    clean.write.mode("overwrite").partitionBy("trade_date").parquet(f"{root}/lines")
    quarantine.write.mode("overwrite").parquet(f"{root}/quarantine")
