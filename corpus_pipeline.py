"""From raw documents to packed training sequences, stage by stage.

Each stage takes all rows that the one before it kept, and its result is written
before the next one starts. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotbook.llm.languages import in_known_languages
from lotbook.llm.mixing import mixed
from lotbook.llm.near_duplicates import without_near_duplicates
from lotbook.llm.packing import packed
from lotbook.llm.repeated_lines import without_repeats
from lotbook.llm.scratch import saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets each document's language; documents whose language can't be told go."""
    return in_known_languages(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages out that an earlier document holds too."""
    return without_repeats(docs).drop("n_removed")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources meet their target weights."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all pieces of documents, with their place in the training sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("identify_language", identify_language),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
