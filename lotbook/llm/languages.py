"""Language identification by Bayesian fusion of several kinds of evidence.

The words of a text, the language that its markup declares, the last part of
its address and the usual languages of its host each say something about its
language. Word likelihoods are counted over the whole corpus. How far
declarations and suffixes can be trusted, and what a host usually holds, are
grouped counts of the languages found from the words alone; a host with few
texts leans on its domain, and a domain on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from lotbook.llm.scratch import saved, small_side
from lotbook.llm.words import text_chunks, word_hashes

BUCKETS = 1 << 14        # hashed words
TABLE = 1 << 23          # most numbers in a word model: beyond 512 languages, words share buckets
SMOOTHING = 5.0          # texts' worth of trust in the wider group
FULL_WORDS = 40          # words depend on each other: longer texts weigh as much as this many
LEAST_CONFIDENCE = 0.6
RARE_WORDS = 2000        # words' worth of trust in the overall share of a word


def _word_counts(languages: list[str], buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(languages) * buckets, np.int64)
        at = {name: k for k, name in enumerate(languages)}
        for batch in batches:
            texts = batch.column(0)
            own = np.array([at.get(x, -1) for x in batch.column(1).to_pylist()], np.int64)
            for first, end in text_chunks(texts):
                hashes, rows = word_hashes(texts.slice(first, end - first))
                language = own[first:end][rows]
                keys, n = np.unique((language * buckets + (hashes % buckets).astype(np.int64))[language >= 0],
                                    return_counts=True)
                totals[keys] += n
        keys = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(keys // buckets), pa.array(keys % buckets), pa.array(totals[keys])],
                                         names=["language", "bucket", "n"])
    return count


def word_model(rows: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of every hashed word in each, from rows of ``_text, _declared``.

    Every declared code of two or three letters has its own likelihoods, however rare it is.
    """
    named = rows.where(F.col("_declared").rlike("^[a-z]{2,3}$")).select("_declared").distinct()
    languages = sorted(r["_declared"] for r in named.collect())      # at most 26^2 + 26^3
    buckets = BUCKETS
    while buckets * len(languages) > TABLE:
        buckets //= 2
    counts = np.zeros((max(1, len(languages)), buckets))
    summed = rows.select("_text", "_declared").mapInArrow(
        _word_counts(languages, buckets), "language long, bucket long, n long").groupBy("language", "bucket").agg(
        F.sum("n").alias("n"))
    for r in summed.toLocalIterator() if languages else ():      # at most TABLE numbers
        counts[r["language"], r["bucket"]] += r["n"]
    # Rare words lean on their share in all languages, so that an unknown word favours none.
    counts += RARE_WORDS * (counts.sum(0) + 1) / (counts.sum() + buckets)
    return languages or ["und"], np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _text_evidence(likelihood: np.ndarray, keep_text: bool):
    """Replaces the text, which is the last column, by its evidence, or adds this to it."""
    table = np.ascontiguousarray(likelihood.T)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for first, end in text_chunks(texts):
                n = end - first
                hashes, rows = word_hashes(texts.slice(first, n))
                words = np.bincount(rows, minlength=n) if len(rows) else np.zeros(n, np.int64)
                each = table[(hashes % len(table)).astype(np.int64)]
                sums = np.stack([np.bincount(rows, each[:, k], n) if len(rows) else np.zeros(n)
                                 for k in range(table.shape[1])], 1)
                sums *= (np.minimum(words, FULL_WORDS) / np.maximum(words, 1))[:, None]
                sums -= sums.max(1, keepdims=True)
                ends = np.arange(0, n * sums.shape[1] + 1, sums.shape[1], dtype=np.int32)
                kept = batch.num_columns - (0 if keep_text else 1)
                yield pa.RecordBatch.from_arrays(
                    [*[c.slice(first, n) for c in batch.columns[:kept]], pa.array(words.astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))],
                    names=[*batch.schema.names[:kept], "_n_words", "_by_text"])
    return score


def _counted(rows: DataFrame, key: str, languages: int) -> DataFrame:
    """Per value of ``key``: how many of its texts read as each language."""
    each = rows.where(F.col(key).isNotNull() & (F.col("_n_words") > 0)).groupBy(
        F.col(key).alias(f"{key}_of"), "_guess").agg(F.count("*").cast("double").alias("n"))
    found = each.groupBy(f"{key}_of").agg(F.map_from_entries(F.collect_list(F.struct("_guess", "n"))).alias("found"))
    numbers = F.transform(F.sequence(F.lit(0), F.lit(languages - 1)),
                          lambda k: F.coalesce(F.try_element_at("found", k), F.lit(0.0)))
    return found.select(f"{key}_of", numbers.alias(f"{key}_n"))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def identified(rows: DataFrame, keep_text: bool = False) -> DataFrame:
    """Adds ``language``, ``confidence`` and ``accepted``, and drops the evidence columns.

    Evidence: ``_text``, ``_declared`` (lower-case language code), ``_suffix`` (last part of the address),
    ``_host`` and ``_domain``; any of them may be null and then says nothing. A text without words, or
    with a confidence below 0.6, is not accepted; without any declared language in the corpus, all texts
    are of the undetermined language ``und``. Repeated rows stay. Other columns are passed through,
    and so is ``_text`` with ``keep_text``.
    """
    languages, likelihood = word_model(rows)
    n = len(languages)
    others = [c for c in rows.columns if c != "_text"]
    passed = [*others, "_text"] if keep_text else others
    schema = rows.select(*passed).schema.add("_n_words", "long").add("_by_text", ArrayType(DoubleType()))
    x = saved(rows.select(*others, "_text").mapInArrow(_text_evidence(likelihood, keep_text), schema).withColumn(
        "_guess", F.array_position("_by_text", F.array_max("_by_text")).cast("int") - 1))
    overall = x.where("_n_words > 0").groupBy("_guess").count().collect()       # one row per language
    usual = np.ones(n)
    for r in overall:
        usual[r["_guess"]] += r["count"]
    corpus = F.array(*[F.lit(float(v)) for v in usual / usual.sum()])
    for key in ("_declared", "_suffix", "_host", "_domain"):
        counts = small_side(saved(_counted(x, key, n)))
        x = x.join(counts, F.col(key) == F.col(f"{key}_of"), "left").drop(f"{key}_of")

    def leaning(counts: str, wider: Column) -> Column:
        """Shares of the languages in a group, smoothed by those of the wider group."""
        held = F.zip_with(counts, wider, lambda c, w: (c + SMOOTHING * w) / (_total(F.col(counts)) + SMOOTHING))
        return F.coalesce(held, wider)

    x = x.withColumn("_wide", leaning("_domain_n", corpus)).withColumn("_prior", leaning("_host_n", F.col("_wide")))
    x = x.withColumn("_score", F.zip_with("_by_text", "_prior", lambda a, p: a + F.log(p)))
    for key in ("_declared", "_suffix"):
        # P(value | language) up to a factor: the language's share among the value's texts over its usual share.
        trust = F.zip_with(leaning(f"{key}_n", corpus), corpus, lambda a, b: F.log(a / b))
        x = x.withColumn("_score", F.zip_with("_score", trust, lambda a, b: a + b))
    best = F.array_max("_score")
    x = x.withColumn("confidence", 1 / _total(F.transform("_score", lambda s: F.exp(s - best))))
    x = x.withColumn("language", F.get(F.array(*[F.lit(v) for v in languages]), F.array_position("_score", best).cast("int") - 1))
    x = x.withColumn("accepted", (F.col("_n_words") > 0) & (F.col("confidence") >= LEAST_CONFIDENCE))
    return x.select(*[c for c in passed if not c.startswith("_") or c == "_text"], "language", "confidence", "accepted")


def _code(value: Column) -> Column:
    return F.lower(F.regexp_extract(value, r"^\s*([A-Za-z]{2,3})\b", 1))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Evidence of ``documents`` rows: their source takes the place of the host."""
    nothing = F.lit(None).cast("string")
    return docs.select("doc_id", F.col("text").alias("_text"), _code(F.col("lang")).alias("_declared"),
                       nothing.alias("_suffix"), F.col("source").alias("_host"), nothing.alias("_domain"))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of web pages (``page_id, url, html``)."""
    tag = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>"
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    return pages.select("page_id", F.regexp_replace("html", tag, " ").alias("_text"),
                        _code(F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([A-Za-z-]+)""", 1)).alias("_declared"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("_suffix"), host.alias("_host"),
                        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("_domain"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document (``doc_id``) and every web page (``page_id``) of a table folder."""
    docs = document_evidence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    pages = page_evidence(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return identified(docs.unionByName(pages, allowMissingColumns=True)).withColumnRenamed("accepted", "kept")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The documents whose language could be told, with ``lang`` set to it and their other columns as they are."""
    # The text travels once, as evidence; the row holds the other columns.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    evidence = document_evidence(docs.withColumn("doc_id", row)).withColumnRenamed("doc_id", "row")
    found = identified(evidence, keep_text=True).where("accepted")
    own = {"lang": F.col("language"), "text": F.col("_text")}
    return found.select(*[own[c].alias(c) if c in own else F.col(f"row.`{c}`") for c in docs.columns])
