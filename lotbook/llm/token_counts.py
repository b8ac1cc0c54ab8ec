"""Token counts of documents for byte-level BPE tokenizers, without keeping any ids.

BPE never merges across pre-tokens, so a text has as many tokens as its
pre-tokens have pieces. Spark splits the texts and gathers the distinct
pre-tokens; the tokenizer counts the pieces of each of them once. The counts
are then joined to the pre-tokens of every document and summed. The most
frequent pre-tokens, a bounded table, are joined where the text is split; only
the rare ones travel, once per document that holds them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved

# Unicode white space, as the tokenizer's \s; Java's own \s is ASCII only.
_SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
# The split pattern of byte-level BPE.
PRE_TOKEN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
             rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
SPECIAL = "<|endoftext|>"       # one token wherever it stands
FREQUENT = 300_000              # about so many pre-tokens at most are joined by broadcast, each of at most FREQUENT_CHARS characters
FREQUENT_CHARS = 32


def pre_tokens(text: Column) -> Column:
    parts = F.split(text, r"<\|endoftext\|>", -1)
    found = F.flatten(F.transform(parts, lambda part: F.regexp_extract_all(part, F.lit(PRE_TOKEN), F.lit(0))))
    return F.concat(found, F.array_repeat(F.lit(SPECIAL), F.size(parts) - 1))


def _piece_counter(tokenizer: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(tokenizer)
        for batch in batches:
            found = model.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in found], pa.int64())],
                names=["piece", "times", "tokens"])
    return count


def token_counted(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    No token is added for begin or end. Null and empty texts have none. Repeated rows are counted
    each for itself.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        counter = _piece_counter(f.read())
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), pre_tokens(text).alias("pieces"))
    distinct = split.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count("*").alias("times"))
    counts = saved(distinct.mapInArrow(counter, "piece string, times long, tokens long"))
    short = counts.where(F.length("piece") <= FREQUENT_CHARS)
    share = min(1.0, FREQUENT / max(1, short.count()))
    least = short.select(F.percentile_approx("times", 1 - share, 100_000)).first()[0] if share < 1 else 0
    frequent = short.where(F.col("times") > least)
    per_piece = split.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "n_bytes", F.explode_outer("pieces").alias("piece"))
    known = per_piece.join(F.broadcast(frequent.select("piece", "tokens")), "piece", "left")
    # What is known is one row per document; a key of its own keeps those rows from meeting in one task.
    rare = F.when(F.col("tokens").isNull(), F.col("piece"))
    known = known.groupBy("row", "doc_id", "n_bytes", rare.alias("rare")).agg(
        F.sum(F.coalesce("tokens", F.lit(0))).alias("sure"), F.count("*").alias("times"))
    known = known.withColumn("piece", F.coalesce("rare", F.concat(F.lit("\x00\x00"), F.col("row").cast("string"))))
    summed = known.join(counts.select("piece", "tokens"), "piece", "left").groupBy("row", "doc_id", "n_bytes").agg(
        F.sum(F.col("sure") + F.col("times") * F.coalesce("tokens", F.lit(0))).alias("n_tokens"))
    return summed.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """Token counts of all documents of a table folder; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counted(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "byte_bpe_50k.json"), limit)
