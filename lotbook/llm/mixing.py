"""Mixing sources to target weights by entropy balancing.

Rates per document are sought that change the corpus least, in relative
entropy, while every source meets its target of words and no document is
taken more than twice. The solution tilts each document's rate exponentially,
``min(2, exp(multiplier * size))``, with one multiplier per source. Newton
steps on the convex dual find the multipliers: each step sums words and slopes
over the documents of all sources at once. Rates are then rounded into whole
copies, from the longest documents down, so that shorter ones make up for what
the longer ones could not meet.
"""

from __future__ import annotations

from math import ceil, floor

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved, small_side
from lotbook.llm.words import word_count

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5     # words of the mix per word of the corpus
MOST_COPIES = 2
STEPS = 60            # most Newton steps
CLOSE = 1e-4          # steps end when the words of every source are this near to its target
PIECES = 256          # documents of a source and size are ordered in this many pieces


def target_words(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source (``_source``, ``source_size``).

    Sources in code point order, null last, weigh 5, 2, 1 and so on again. They share 150 % of all
    words by weight, but none gets more than twice its size; the others share what that leaves.
    """
    everything = Window.partitionBy(F.lit(0))      # one row per source
    ranked = sources.withColumn("_at", F.row_number().over(everything.orderBy(F.col("_source").asc_nulls_last())) - 1)
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    most = (MOST_COPIES * F.col("source_size")).cast("double")
    x = ranked.withColumn("_weight", F.get(weights, F.pmod("_at", F.lit(len(WEIGHTS))))).withColumn("_most", most)
    # In order of the level at which a source is full, all before the first one with room are full.
    full = everything.orderBy(F.col("_most") / F.col("_weight"), "_at").rowsBetween(Window.unboundedPreceding, -1)
    left = TOTAL_SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(full), F.lit(0.0))
    weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(full), F.lit(0.0))
    x = x.withColumn("_level", left / weight)
    level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_most"), F.struct(
        F.col("_most") / F.col("_weight"), F.col("_at"), F.col("_level").alias("level")))).over(everything)["level"]
    return x.withColumn("target", F.least("_most", F.coalesce(F.col("_weight") * level, F.col("_most")))).drop(
        "_at", "_weight", "_most", "_level")


def _same(a: str, b: str = "_source") -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _rate(multiplier: str, size: str) -> Column:
    """``min(2, exp(multiplier * size))``."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(F.col(multiplier) * F.col(size), F.lit(1.0))))


def multipliers(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """The ``multiplier`` with which each source of ``sources`` (``_source, source_size, target``) meets its target.

    ``sizes`` (``_source, size, n``) says how many documents of each size above 0 a source has: documents of
    one size have one rate, so sums over these rows are sums over the documents. Newton steps
    on the logarithm of the words keep to the interval that is known to hold the solution.
    """
    least = sizes.groupBy(F.col("_source").alias("_of")).agg(F.min("size").alias("_least"))
    sources = sources.join(least, _same("_of")).drop("_of")
    share = F.log(F.col("target") / F.col("source_size"))
    zero, most = F.lit(0.0), F.log(F.lit(float(MOST_COPIES)))
    full = share > most - 1e-12      # every document is taken as often as it may be
    state = small_side(saved(sources.select(
        F.col("_source").alias("_of"), "target", F.when(full, most / F.col("_least")).otherwise(zero).alias("multiplier"),
        F.when(share < 0, share / F.col("_least")).otherwise(zero).alias("_low"),
        F.when(share < 0, zero).otherwise(most / F.col("_least")).alias("_high"))))
    for _ in range(STEPS):
        rate = _rate("multiplier", "size")
        words = F.col("size") * F.col("n") * rate
        sums = sizes.join(state, _same("_of")).groupBy(*state.columns).agg(
            F.sum(words).alias("_words"),
            F.sum(F.when(rate < MOST_COPIES, words * F.col("size")).otherwise(zero)).alias("_slope"))
        below = F.col("_words") < F.col("target")
        x = sums.withColumn("_low", F.when(below, F.col("multiplier")).otherwise(F.col("_low"))).withColumn(
            "_high", F.when(below, F.col("_high")).otherwise(F.col("multiplier")))
        step = F.col("multiplier") - F.log(F.col("_words") / F.col("target")) * F.try_divide("_words", "_slope")
        halved = (F.col("_low") + F.col("_high")) / 2
        near = F.abs(F.col("_words") / F.col("target") - 1) <= CLOSE
        state = saved(x.withColumn("_near", near).withColumn("multiplier", F.when(near, F.col("multiplier")).when(
            (step > F.col("_low")) & (step < F.col("_high")), step).otherwise(halved)).drop("_words", "_slope"))
        if state.where("not _near").isEmpty():
            break
        state = small_side(state.drop("_near"))
    return state.select("_of", "target", "multiplier")


def whole_copies(sizes: pd.DataFrame) -> pd.DataFrame:
    """Copies to take of all documents of each size of one source (``size, n, rate, target``).

    From the longest size down, each takes what its rate asks for together with what longer ones left
    open, but no more than the target has room for and no less than shorter documents could not make up.
    A source has few sizes: together they are at most its words, so there are under ``sqrt(2 * words)``.
    """
    x = sizes.sort_values("size", ascending=False)
    target = float(x["target"].iloc[0])
    rest, taken, wanted, copies = int((x["size"] * x["n"]).sum()), 0, 0.0, []
    for size, n, rate in zip(x["size"].tolist(), x["n"].tolist(), x["rate"].tolist(), strict=True):
        rest -= size * n
        wanted += size * n * rate
        most = min(MOST_COPIES * n, max(0, floor((target - taken) / size + 1e-9)))
        least = min(MOST_COPIES * n, max(0, ceil((target - taken - MOST_COPIES * rest) / size - 1e-9)))
        if least <= most:
            k = min(most, max(least, round((wanted - taken) / size)))
        else:       # no number meets the target: take the nearer one
            short = target - taken - most * size - MOST_COPIES * rest
            k = most if short <= taken + least * size - target else least
        taken += k * size
        copies.append(k)
    return x.assign(copies=copies)[["_source", "size", "n", "copies"]]


def copy_plan(sized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sources with ``source_size`` and ``target``, and the plan of each of their sizes above 0: the copies
    ``_whole`` that all documents get, and the highest ``_order`` of those that get one more (null: none does)."""
    thin = saved(sized.select("_source", "size", "_order"))
    piece = F.shiftright("_order", 64 - PIECES.bit_length() + 1)     # in the order of _order
    cells = saved(thin.groupBy("_source", "size", piece.alias("_piece")).agg(F.count("*").alias("n")))
    sizes = saved(cells.groupBy("_source", "size").agg(F.sum("n").alias("n")))
    sources = saved(target_words(sizes.groupBy("_source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"))))
    sizes = sizes.where("size > 0")
    found = multipliers(sizes, sources)
    rated = sizes.join(small_side(found), _same("_of")).select(
        "_source", "size", "n", _rate("multiplier", "size").alias("rate"), "target")
    copies = saved(rated.groupBy("_source").applyInPandas(
        whole_copies, "_source string, size long, n long, copies long"))
    plan = copies.select(F.col("_source").alias("_from"), F.col("size").alias("_long"),
                         F.floor(F.col("copies") / F.col("n")).cast("int").alias("_whole"),
                         (F.col("copies") % F.col("n")).alias("_more"))
    # The piece in which the last document with one more copy lies, then that document.
    upto = F.sum("n").over(Window.partitionBy("_source", "size").orderBy("_piece"))      # at most PIECES rows
    here = _same("_from") & (F.col("_long") == F.col("size"))
    last = saved(cells.withColumn("_upto", upto).join(small_side(plan.where("_more > 0")), here).where(
        (F.col("_upto") >= F.col("_more")) & (F.col("_upto") - F.col("n") < F.col("_more"))).select(
        "_from", "_long", F.col("_piece").alias("_in"), (F.col("_more") - F.col("_upto") + F.col("n")).alias("_at")))
    place = F.row_number().over(Window.partitionBy("_source", "size", "_in").orderBy("_order"))
    ends = thin.join(small_side(last), here & (piece == F.col("_in"))).withColumn("_place", place).where(
        F.col("_place") == F.col("_at")).select("_source", "size", F.col("_order").alias("_last"))
    return sources, saved(plan.join(ends, here, "left").select("_from", "_long", "_whole", "_last"))


def copies_planned(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``row`` (its columns), ``size, source_size, target`` and ``copies`` (0, 1 or 2).

    Needs ``doc_id, text, source``. Null texts have size 0 and are never taken; a null source is a source of
    its own. Repeated rows get the same number of copies, so their source can miss its target by as many.
    The same rows give the same plan at every run.
    """
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                        F.col("source").cast("string").alias("_source"), word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("_order"))
    sources, plan = copy_plan(sized)
    x = sized.join(small_side(sources.withColumnRenamed("_source", "_of")), _same("_of")).join(
        small_side(plan), _same("_from") & (F.col("_long") == F.col("size")), "left")
    one_more = F.coalesce(F.col("_order") <= F.col("_last"), F.lit(False)).cast("int")
    return x.select("row", "size", "source_size", "target", F.coalesce(F.col("_whole") + one_more, F.lit(0)).alias("copies"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: every row as often as its rate was rounded to, with its own columns. Rows without words go."""
    x = copies_planned(docs).where("copies > 0")
    return x.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        *[F.col(f"row.`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return copies_planned(docs).select("row.doc_id", "size", "source_size", "target",
                                       (F.col("size") * F.col("copies")).cast("long").alias("taken"))
