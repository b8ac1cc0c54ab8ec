"""Bottom-k fingerprints of documents.

A fingerprint keeps the smallest hashes of a text's distinct five-word
shingles. Fingerprints of parts merge into that of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles. All of
it runs as column expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotbook.llm.words import SHINGLE_WORDS, word_array

SIZE = 256
HASH_BITS = 48   # eight base64 characters per hash


def shingle_column(words: str) -> Column:
    """Hashes of the five-word shingles of a word array column; fewer words make one shingle, none make none."""
    at = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))))
    return F.coalesce(F.transform(at, lambda i: F.call_function("shiftrightunsigned", F.xxhash64(
        *[F.get(words, i + k) for k in range(SHINGLE_WORDS)]), F.lit(64 - HASH_BITS))), F.array().cast("array<long>"))


def bottom(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 for two texts without words."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, a), b))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise(
        (size - 1) * F.lit(2.0 ** HASH_BITS) / F.element_at(a, size))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 where the first has none."""
    union = distinct_shingles(merged(a, b, size), size)
    own = distinct_shingles(a, size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), resemblance(a, b, size) * union / own))


def as_text(a: Column) -> Column:
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")
    return F.translate(F.base64(F.unhex(digits)), "\r\n", "")


def merged_by(rows: DataFrame, by: list[str], fingerprint: str, size: int = SIZE) -> DataFrame:
    """One fingerprint per group. Groups are cut into 64 parts first, so that a hot one fits its tasks."""
    hashes = rows.select(*by, F.explode(fingerprint).alias("_hash")).distinct()
    part = hashes.withColumn("_part", F.pmod("_hash", F.lit(64)))
    for keys in ([*by, "_part"], by):
        order = Window.partitionBy(*keys).orderBy("_hash")
        part = part.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= size)
    return part.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(fingerprint))


def with_next(rows: DataFrame, pieces: int) -> DataFrame:
    """``id, text`` rows by descending id, cut into ``pieces`` ranges that each also hold the row after their last.

    A window over (``_piece``) ordered by ``_order`` then sees every row's successor; after the last
    row comes the first. Rows with ``_guest`` set are the added copies.
    """
    shares = [k / pieces for k in range(1, pieces)] or [0.5]
    found = rows.select(F.percentile_approx("_order", shares, 10 * pieces).alias("b")).first()["b"] or []
    bounds = sorted(set(found))
    # Two short searches find the range among many.
    step = max(1, math.isqrt(len(bounds)))
    groups = [bounds[k:k + step] for k in range(0, len(bounds), step)]
    if bounds:
        heads = F.array(*[F.lit(g[0]).cast("long") for g in groups])
        tails = F.array(*[F.array(*[F.lit(b).cast("long") for b in g]) for g in groups])
        group = F.size(F.filter(heads, lambda b: b < F.col("_order")))
        inside = F.size(F.filter(F.get(tails, F.greatest(group - 1, F.lit(0))), lambda b: b < F.col("_order")))
        rows = rows.withColumn("_piece", F.when(group == 0, F.lit(0)).otherwise((group - 1) * step + inside))
    else:
        rows = rows.withColumn("_piece", F.lit(0))
    firsts = rows.groupBy("_piece").agg(F.min("_order").alias("_order"))   # at most one row per piece
    everything = Window.orderBy("_piece")
    firsts = firsts.select("_order", F.coalesce(F.lag("_piece").over(everything), F.max("_piece").over(
        everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"),
        F.lag("_piece").over(everything).isNull().alias("_wraps"))
    guests = (rows.join(F.broadcast(firsts), "_order").groupBy("_before", "_wraps", "_order")
              .agg(F.min("text").alias("text")))
    return rows.withColumn("_guest", F.lit(0)).unionByName(guests.select(
        F.lit(None).cast("long").alias("doc_id"), "text", "_order", F.col("_before").alias("_piece"),
        F.lit(1).alias("_guest")))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy, and their likeness.

    The edited copy replaces the last half of a text's characters by the beginning of the next
    document's, by descending ``doc_id`` (equal ids by text, null ids last, the first after the last).
    A null text counts as empty; texts without words have the empty fingerprint. Repeated rows stay.
    """
    last = F.lit(-(1 << 63)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("_order", F.bitwise_not(F.coalesce("doc_id", last)))
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("_piece").orderBy("_guest", "_order", "text")
    x = with_next(rows, pieces).withColumn("_next", F.lead("text").over(order))
    x = x.withColumn("_words", word_array(F.col("text"))).withColumn("_print", bottom(shingle_column("_words"))).drop("_words")
    x = x.withColumn("_next_print", F.lead("_print").over(order)).where("_guest = 0")
    x = x.withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    x = x.withColumn("_edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
                                         F.substring(F.col("_next"), F.lit(1), half)))
    x = x.withColumn("_edited_words", word_array(F.col("_edited"))).withColumn(
        "_edited_print", bottom(shingle_column("_edited_words")))
    return x.select("doc_id", "n_chars", F.sha2(F.encode("_edited", "UTF-8"), 256).alias("edited_sha256"),
                    as_text(F.col("_print")).alias("fingerprint"), as_text(F.col("_edited_print")).alias("edited_fingerprint"),
                    resemblance(F.col("_print"), F.col("_edited_print")).alias("near_edited"),
                    resemblance(F.col("_print"), F.col("_next_print")).alias("near_next"),
                    distinct_shingles(F.col("_print")).alias("n_shingles_estimate"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents of a table folder."""
    return fingerprinted(spark.read.parquet(f"{tables_dir}/documents.parquet"))
