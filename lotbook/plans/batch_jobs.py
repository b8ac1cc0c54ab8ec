"""One costing run over the whole open queue and one shared stock.

Each step draws on the lots as the step before left them: cut orders, customer
returns, true-ups of earlier overselling, cuts and assembly of goods that sales
lack, and the sales themselves. The lots between steps are written to the
shared checkpoint folder. All movements are numbered together at the end, and so
are the rows of the lot log.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotbook.functions.codes import ROUTE_SPLIT_CHILD, ROUTE_SPLIT_PARENT
from lotbook.functions.money import MONEY, QTY, UNIT_COST
from lotbook.operators import conversion as V
from lotbook.operators import costing as C
from lotbook.operators import queue as Q
from lotbook.operators import splits as S
from lotbook.operators.scan import prefix_sums
from lotbook.plans.run_jobs import RUN_AS_OF, RUN_DAY, write_run
from lotbook.session import ensure_checkpoint_dir
from lotbook.sources.tables import Tables


def fixed(df: DataFrame, key: str = "demand_id") -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back, dealt by ``key``.

    A checkpointed frame would keep the size that was estimated for its plan. Joins multiply these sizes, and
    over the steps of a run they grow to numbers too long to plan with; a table has the size of its files.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/lotbook-batch-{uuid.uuid4().hex}"
    df.repartition(key).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BatchRun:
    """The state that the steps of a run share: the lots as they stand, and what was booked so far."""

    def __init__(self, t: Tables, day, as_of) -> None:
        self.t, self.day, self.as_of = t, day, as_of
        self.lots = t.lots
        self.movements: list[DataFrame] = []
        self.changes: list[DataFrame] = []
        self.cuts: list[DataFrame] = []

    def book(self, slices: DataFrame, movements: DataFrame, move_type: str, direction: int) -> None:
        """Keep a step's movements and lot changes for numbering; later steps come later in both."""
        step = F.lit(len(self.movements)).alias("step")
        self.movements.append(movements.select("*", step))
        self.changes.append(slices.select(
            step, "demand_id", "seq", "store_no", "lot_id", "goods_id", "vendor_id", F.lit(move_type).alias("move_type"),
            F.abs("qty").cast(QTY).alias("qty"), F.col("price").cast(UNIT_COST).alias("price"), F.lit(direction).alias("direction"), "tax"))

    def stand(self, lots: DataFrame) -> None:
        self.lots = fixed(lots, "lot_id")

    def convert(self, used: DataFrame, made: DataFrame) -> None:
        """Turn goods into others: what is used is booked as a loss, what is made as an overage of no demand."""
        for side, kind, sign, route in ((used, "8", -1, ROUTE_SPLIT_PARENT), (made, "5", 1, ROUTE_SPLIT_CHILD)):
            moves = C.slice_movements(side.withColumns({
                "amount": F.lit(0), "bin_no": F.lit(None).cast("string"), "price2": F.lit(None).cast(UNIT_COST)}),
                self.day, self.as_of, kind, sign)
            self.book(side, moves.withColumns({"demand_id": F.lit(0).cast("bigint"), "route": F.lit(route)}), kind, sign)
        self.stand(S.lots_converted(self.lots, used, made, self.day))

    def cut(self, requests: DataFrame, recipes: DataFrame, families: DataFrame, defaults: DataFrame, order: bool) -> None:
        requests = fixed(requests)
        if requests.isEmpty():
            return
        rows = fixed(S.cuts(requests, recipes, families, self.lots, defaults))
        placed = fixed(S.placed_cuts(rows, self.lots))
        self.cuts.append(placed.withColumn("cut_order", F.lit(order)))
        self.convert(*S.conversion_sides(placed))


def _assemble(run: BatchRun, needs: DataFrame, defaults: DataFrame) -> None:
    """Make goods that sales lack from their components, one lot per demand."""
    t = run.t
    requests = fixed(C.assembly_requests(needs, run.lots, t.goods_parts))
    if requests.isEmpty():
        return
    parts, made = C.bom_assemble(requests, t.goods_parts, run.lots, defaults, run.day)
    parts, made = fixed(parts, "request_id"), fixed(made, "request_id")
    store = requests.select(F.col("demand_id").alias("request_id"), "store_no")
    usual = defaults.select("store_no", F.col("goods_id").alias("component_id"), *[
        F.col(c).alias(f"_{c}") for c in ("vendor_id", "contract_no", "mode", "tax", "price")])
    terms = run.lots.select("lot_id", *[F.col(c).alias(f"_l_{c}") for c in ("vendor_id", "contract_no", "mode", "tax", "price")])
    x = parts.join(store, "request_id").join(usual, ["store_no", "component_id"], "left").join(terms, "lot_id", "left")
    short = F.col("lot_id").isNull()
    # An agency default is a commission ratio, not a price.
    price = F.when(short, F.when(F.coalesce(F.col("_mode") != "6", F.lit(True)), F.coalesce("_price", F.lit(0))).otherwise(0)).otherwise(
        F.col("_l_price"))
    pick = {c: F.when(short, F.col(f"_{c}")).otherwise(F.col(f"_l_{c}")) for c in ("vendor_id", "contract_no", "mode")}
    order = Window.partitionBy("request_id").orderBy("component_id", "seq")      # the components of one demand
    used = fixed(x.select(
        "store_no", F.col("request_id").alias("demand_id"), F.row_number().over(order).alias("cut"), F.col("component_id").alias("parent_id"),
        F.col("lot_id").alias("parent_lot_id"), F.col("qty").alias("parent_qty"), price.cast(UNIT_COST).alias("parent_price"),
        *[v.alias(c) for c, v in pick.items()], F.coalesce(F.when(short, F.col("_tax")).otherwise(F.col("_l_tax")), F.lit(1)).cast(
            "decimal(8,5)").alias("tax"), F.when(short, "short").otherwise("lot").alias("source")))
    first = F.greatest(C.max_id(run.lots, "lot_id"), C.max_id(made, "lot_id"))
    placed = S.parent_shortfall_lots(used, run.lots, first).withColumnRenamed("parent_lot_id", "_pl")
    used = used.join(placed, ["store_no", "demand_id", "cut"], "left").select(
        "store_no", "demand_id", F.col("cut").alias("seq"), F.col("parent_id").alias("goods_id"),
        F.coalesce("parent_lot_id", "_pl").alias("lot_id"), F.col("parent_qty").alias("qty"), F.col("parent_price").alias("price"),
        "vendor_id", "contract_no", "mode", "tax", (F.col("source") == "short").alias("provisional"), F.coalesce("kind", F.lit(1)).alias("kind"))
    own = defaults.select("store_no", "goods_id", "vendor_id", "contract_no", "tax")
    made = made.join(own, ["store_no", "goods_id"], "left").select(
        "store_no", F.col("request_id").alias("demand_id"), F.lit(1).alias("seq"), "goods_id", "lot_id", F.col("lot_qty").alias("qty"), "price",
        "vendor_id", "contract_no", F.lit("1").alias("mode"), F.coalesce("tax", F.lit(1)).cast("decimal(8,5)").alias("tax"),
        F.lit(False).alias("provisional"), F.lit(0).alias("kind"))
    run.convert(fixed(used), fixed(made))


def _cost_sales(run: BatchRun, needs: DataFrame, defaults: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Costed slices of the sales, and the bundles (``of_demand``) left whole because a component can't be costed."""
    t = run.t
    costed = fixed(C.cost_sales(needs, run.lots, t.vendor_terms, t.contracts, defaults, t.goods, t.stores,
                                lines.select("demand_id", "discount")))
    short = costed.filter("blocked").join(needs.filter("in_bundle").select("demand_id", "of_demand"), "demand_id").select(
        "of_demand").distinct()
    short = fixed(short, "of_demand")
    if not short.isEmpty():
        # What these bundles would have drawn goes to later demand, so nothing else becomes short by it.
        needs = needs.join(short, "of_demand", "left_anti").select(*needs.columns)
        costed = fixed(C.cost_sales(needs, run.lots, t.vendor_terms, t.contracts, defaults, t.goods, t.stores,
                                    lines.select("demand_id", "discount")))
    return costed, short


def batch_run(t: Tables, day=RUN_DAY, as_of=RUN_AS_OF) -> dict[str, DataFrame]:
    """Every output of one run: report, movements, cost lines, lots, lot log, split records, last costs, stock accounts
    and the queue as it stands afterwards."""
    ensure_checkpoint_dir(t.spark)
    run = BatchRun(t, day, as_of)
    queue = Q.open_queue(t.demand)
    needs = fixed(Q.queue_needs(queue, t.goods, t.goods_parts))
    whole = fixed(Q.without_terms(queue, needs, t.stores), "of_demand")
    ready = fixed(needs.join(whole, "of_demand", "left_anti").select(*needs.columns))

    recipes = fixed(V.split_eligible(t.goods_parts, t.goods, t.store_goods, t.vendor_terms), "goods_id")
    families = V.split_families(t.goods_parts)
    made_of = t.goods_parts.filter("part_kind = 'assembly' AND tag = 0").select("goods_id", F.col("part_id").alias("_p"))
    keys = (ready.select("store_no", "goods_id").unionByName(recipes.select("store_no", F.col("parent_id").alias("goods_id")))
            .unionByName(ready.join(made_of, "goods_id").select("store_no", F.col("_p").alias("goods_id"))).distinct())
    last = t.get("last_costs")
    defaults = C.default_cost(t.store_goods, t.vendor_terms, t.contracts, t.goods, last, keys)
    defaults = fixed(defaults, "goods_id")
    orders = t.get("cut_orders").filter((F.col("paper_date") == F.lit(day)) & (F.col("qty") > 0)).select(
        F.col("paper_id").alias("demand_id"), F.rtrim("store_no").alias("store_no"), "goods_id",
        F.col("qty").cast(QTY).alias("make_qty"), F.lit(0).cast(MONEY).alias("amount"))
    run.cut(orders, recipes, families, defaults, order=True)

    # A bundle's discount stands on the line of its first component.
    first = ready.groupBy("of_demand").agg(F.min("demand_id").alias("_first"))
    lines = C.demand_lines(queue, t.receipts, t.receipt_lines).withColumnRenamed("demand_id", "of_demand")
    lines = fixed(ready.select("demand_id", "of_demand").join(lines, "of_demand").join(first, "of_demand").withColumn(
        "discount", F.when(F.col("demand_id") == F.col("_first"), F.col("discount"))).drop("of_demand", "_first"))
    cost_lines = []

    returned = fixed(C.cost_returns(ready, run.lots, defaults).drop("discount").join(
        lines.select("demand_id", "discount"), "demand_id", "left"))
    run.book(returned, C.slice_movements(returned, day, as_of, "10", 1), "10", 1)
    run.stand(C.lot_balances(run.lots, C.lot_deltas(returned, 1), C.return_lots(returned, day)))
    cost_lines.append(C.sale_cost_lines(returned, lines, t.cost_lines, day, -1).withColumn("cost2", F.lit(None).cast(MONEY)))

    trued = fixed(C.provisional_true_up(ready, run.lots, t.vendor_terms, t.contracts))
    run.book(trued, C.true_up_rows(trued, day, as_of), "3", -1)
    run.changes.append(trued.select(
        F.lit(len(run.movements) - 1).alias("step"), "demand_id", "seq", "store_no", F.col("prov_lot_id").alias("lot_id"), "goods_id",
        F.col("prov_vendor_id").alias("vendor_id"), F.lit("3").alias("move_type"), "qty", F.col("prov_price").alias("price"),
        F.lit(1).alias("direction"), "tax"))
    run.stand(C.lot_balances(run.lots, C.true_up_deltas(trued), run.lots.limit(0)))

    run.cut(V.conversion_shortfall(ready, run.lots, t.goods), recipes, families, defaults, order=False)
    _assemble(run, ready, defaults)

    costed, short_bundles = _cost_sales(run, ready, defaults, lines)
    slices = fixed(C.sale_slices(costed, C.provisional_lots(costed, run.lots)))
    run.book(slices, C.slice_movements(slices, day, as_of), "3", -1)
    run.stand(C.lot_balances(run.lots, C.lot_deltas(slices), C.new_lots(slices.filter("provisional"), day)))
    cost_lines.append(C.sale_cost_lines(slices, lines, t.cost_lines, day))

    paid = ready.filter(F.col("open_qty") == 0).join(short_bundles, "of_demand", "left_anti")
    paid = C.zero_qty_sales(paid.select("demand_id", "store_no", "goods_id", "open_qty", "open_amount").withColumns(
        {"move_type": F.lit("3"), "lot_id": F.lit(None).cast("bigint")}), defaults)
    # Without a quantity, the price holds the whole cost.
    paid = fixed(paid.withColumns({
        "seq": F.lit(1), "kind": F.lit(1), "qty": F.lit(1).cast(QTY), "lot_id": F.lit(0).cast("bigint"), "price": F.col("cost").cast(UNIT_COST),
        "price2": F.lit(None).cast(UNIT_COST), "ratio": F.lit(None).cast("decimal(12,6)"), "provisional": F.lit(True),
        "bin_no": F.lit(None).cast("string"), "discount": F.lit(None).cast(MONEY)}))
    kinds = ready.select("demand_id", F.col("move_type").alias("_kind"))
    moves = C.slice_movements(paid, day, as_of).join(kinds, "demand_id").withColumns(
        {"qty": F.lit(0).cast(QTY), "move_type": F.col("_kind")}).drop("_kind")
    run.movements.append(moves.withColumn("step", F.lit(len(run.movements))))
    cost_lines.append(C.sale_cost_lines(paid, lines, t.cost_lines, day).withColumn("qty", F.lit(0).cast(QTY)))

    # What is left, signed like the queue.
    of = needs.select("demand_id", "of_demand", "open_qty", "open_amount")
    site = t.stores.filter("store_type = 3").select(F.rtrim("store_no").alias("store_no"), F.lit(True).alias("_dc")).distinct()
    blocked = costed.filter("blocked").join(of, "demand_id").join(site, "store_no", "left").select(
        "of_demand", F.when(F.col("_dc"), Q.BEYOND_BIN).otherwise(Q.STILL_SHORT).alias("reason"),
        (-F.col("qty")).alias("left_qty"), (-F.col("amount")).alias("left_amount"))
    covered = trued.groupBy("demand_id").agg(F.sum("qty").alias("_c"))
    waiting = C.true_up_demand(ready).select("demand_id", "of_demand", "open_qty", "open_amount").join(covered, "demand_id", "left")
    rest = F.col("open_qty") + F.coalesce("_c", F.lit(0))
    waiting = waiting.withColumn("left_qty", rest).filter("left_qty <> 0").select(
        "of_demand", F.lit(Q.NOT_COVERED).alias("reason"), "left_qty",
        F.round(F.col("open_amount") * F.col("left_qty") / F.col("open_qty"), 2).alias("left_amount"))
    whole = whole.unionByName(short_bundles.withColumn("reason", F.lit(Q.SHORT_COMPONENT)))
    report = fixed(Q.queue_report(queue, whole, [blocked, waiting]))

    moves = reduce(DataFrame.unionByName, run.movements)
    ids = needs.select(F.col("demand_id").alias("_need"), "of_demand")
    moves = C.dense_ids(moves, [F.col("step"), F.col("demand_id"), F.col("lot_id"), F.col("seq")], C.max_id(t.movements, "movement_id"), "movement_id")
    moves = moves.join(ids, F.col("demand_id") == F.col("_need"), "left").withColumn(
        "demand_id", F.coalesce("of_demand", "demand_id")).select(*C.MOVEMENT_COLUMNS)
    state = report.select("demand_id", F.col("left_qty").alias("_q"), F.col("left_amount").alias("_a"))
    after = t.demand.join(state, "demand_id", "left").withColumns({
        "open_qty": F.coalesce("_q", "open_qty").cast(QTY), "open_amount": F.coalesce("_a", "open_amount").cast(MONEY)}).select(*t.demand.columns)
    touched = reduce(DataFrame.unionByName, [c.select("store_no", "goods_id") for c in run.changes])
    result = {"report": report, "movements": moves, "cost_lines": reduce(DataFrame.unionByName, cost_lines).select(*C.COST_LINE_COLUMNS),
              "lots": run.lots, "lot_log": _numbered_log(run, ids), "demand": after,
              "stock_accounts": C.stock_account_refresh(run.lots, touched, t.stock_accounts)}
    if run.cuts:
        cuts = reduce(DataFrame.unionByName, run.cuts)
        result["split_records"] = cuts.join(ids, (F.col("demand_id") == F.col("_need")) & ~F.col("cut_order"), "left").withColumn(
            "demand_id", F.coalesce("of_demand", "demand_id")).drop("_need", "of_demand")
        result["last_costs"] = S.upsert_last_costs(last, S.last_costs(cuts))
    return result


def _numbered_log(run: BatchRun, ids: DataFrame) -> DataFrame:
    """The changes of all steps as log rows, numbered per lot after its last logged serial."""
    lot = ["store_no", "lot_id"]
    changes = reduce(DataFrame.unionByName, run.changes)
    n = prefix_sums(changes, lot, [F.col(c) for c in ("step", "demand_id", "seq", "direction")], {"serial": F.lit(1)})
    before = run.t.get("lot_log").groupBy("lot_id").agg(F.max("serial").alias("_before"))
    return n.join(before, "lot_id", "left").join(ids, F.col("demand_id") == F.col("_need"), "left").select(
        *lot, (F.coalesce("_before", F.lit(0)) + F.col("serial")).cast("int").alias("serial"), "goods_id", "vendor_id", "move_type", "qty",
        "price", F.lit(run.day).alias("log_date"), "direction", "tax")


def costing_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one run over the whole open queue posts and leaves of each demand."""
    return batch_run(Tables(spark, tables_dir))["report"]


def run_costing_batch(spark: SparkSession, tables_dir: str, out_dir: str, run_id: str, day=RUN_DAY, as_of=RUN_AS_OF) -> DataFrame:
    """Run once and write every output under ``out_dir`` (see :func:`lotbook.plans.run_jobs.write_run`); returns the report.

    A run that was written to its end is not run again: its report comes back as it is.
    """
    done = Tables(spark, out_dir.rstrip("/"))
    root = out_dir.rstrip("/")
    if done.exists(f"{root}/_published/run_id={run_id}"):
        return spark.read.parquet(f"{root}/report").filter(F.col("run_id") == run_id).drop("run_id")
    write_run(batch_run(Tables(spark, tables_dir), day, as_of), out_dir, run_id)
    return spark.read.parquet(f"{root}/report").filter(F.col("run_id") == run_id).drop("run_id")
