"""Quality rules whose limits adapt to each language and source.

Every document is measured natively. Mergeable KLL quantile sketches of the
measures are kept per language and source; a source with few documents is
judged by the merged sketch of its language. A document fails when a measure
lies far outside the usual range of its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved
from lotbook.llm.words import SPACES, word_array

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP_DOCUMENTS = 200    # fewer: the group's limits come from its whole language
SPREADS = 6              # how many times the usual distance from the median a measure may lie away from it

# Measure -> least distance from the median that counts as unusual, however narrow the group.
MEASURES = {"symbol_share": 0.08, "repeated_line_share": 0.4, "repeated_word_share": 0.3,
            "upper_share": 0.3, "word_length": 3.0}


def _removed(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def measured(docs: DataFrame) -> DataFrame:
    """Adds to ``text`` rows: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the measures."""
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    x = docs.withColumn("_words", word_array(F.col("_text"))).withColumn("_lines", lines)
    x = x.withColumn("n_words", F.size("_words").cast("long"))
    # Window hashes share a long with their position: sorting it brings equal windows together.
    x = x.withColumn("_bits", F.length(F.bin("n_words")).cast("int"))
    at = F.when(F.col("n_words") >= 3, F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    x = x.withColumn("_windows", F.sort_array(F.transform(at, lambda i: F.call_function(
        "shiftleft", F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
        F.col("_bits")).bitwiseOR(i.cast("long")))))

    def window(i: Column) -> Column:
        return F.call_function("shiftright", F.get("_windows", i), F.col("_bits"))

    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    x = x.withColumn("_again", F.filter("_windows", lambda _, i: F.coalesce(window(i) == window(i + 1), F.lit(False))
                                        | ((i > 0) & F.coalesce(window(i) == window(i - 1), F.lit(False)))))
    x = x.withColumn("n_repeat_words", F.size(F.array_distinct(F.flatten(F.transform("_again", lambda w: F.array(
        w.bitwiseAND(low), w.bitwiseAND(low) + 1, w.bitwiseAND(low) + 2))))).cast("long"))
    x = x.withColumns({
        "word_chars": (F.char_length(text) - _removed(text, SPACES)).cast("long"),
        "n_symbols": _removed(text, SYMBOLS).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_n_lines": F.size("_lines"),
        "_upper": _removed(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    }).drop("_words", "_windows", "_again", "_lines", "_bits")
    some = F.greatest(F.col("word_chars"), F.lit(1))
    return x.withColumns({
        "symbol_share": F.col("n_symbols") / some,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest("_n_lines", F.lit(1)),
        "repeated_word_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "upper_share": F.col("_upper") / some,
        "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    }).drop("_n_lines", "_upper")


def adaptive_limits(rows: DataFrame) -> DataFrame:
    """``_lang, _source`` and a ``[lowest, highest]`` range per measure, from the sketches of the group."""
    sketches = saved(rows.groupBy("_lang", "_source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES]))
    by_language = sketches.groupBy("_lang").agg(*[F.kll_merge_agg_double(F.col(m)).alias(f"all_{m}") for m in MEASURES])
    out = sketches.join(by_language, "_lang")

    def limits(measure: str, slack: float) -> Column:
        sketch = F.when(F.col("n") >= GROUP_DOCUMENTS, F.col(measure)).otherwise(F.col(f"all_{measure}"))
        low, middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5, 0.6))
        away = F.greatest(F.lit(slack), SPREADS * F.greatest(middle - low, high - middle))
        return F.array(middle - away, middle + away).alias(f"limits_{measure}")

    return out.select("_lang", "_source", *[limits(m, slack) for m, slack in MEASURES.items()])


def judged(docs: DataFrame) -> DataFrame:
    """``doc_id``, counts, ``base_failed``, ``kept`` and the measures for every row of ``docs``.

    Reads ``doc_id, text, lang, source``; other columns are ignored. Null and empty texts have no
    words and fail the base rule. Null languages and sources are groups like any other. Repeated
    rows are judged alike.
    """
    absent = F.lit("\x00")
    rows = docs.select("doc_id", F.col("text").alias("_text"), F.coalesce("lang", absent).alias("_lang"),
                       F.coalesce("source", absent).alias("_source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = saved(measured(rows).drop("_text").withColumn("base_failed", failed))
    limits = adaptive_limits(rows.where("not base_failed"))
    usual = F.lit(True)
    for m in MEASURES:
        usual = usual & F.coalesce(F.col(m).between(F.get(f"limits_{m}", F.lit(0)), F.get(f"limits_{m}", F.lit(1))),
                                   F.lit(True))
    return rows.join(limits, ["_lang", "_source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"), *MEASURES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document of a table folder."""
    return judged(spark.read.parquet(f"{tables_dir}/documents.parquet"))
