"""Removal of passages that repeat across documents, found by winnowed runs of words.

Of every 25 neighbouring runs of 25 words, the one with the smallest hash is
kept. The choice depends on these words alone, so two documents that share 49
words or more keep at least one run of them in common, wherever the passage
stands and however it is broken into sentences and lines. Kept runs in a shared
passage touch or overlap. Where a run occurs again, the first occurrence, the
one in the document with the smallest id, stays; later ones are compared with it
by 128-bit digests and removed together with the words around them that are
equal too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved, small_side
from lotbook.llm.words import mix, placed_words, text_chunks

RUN_WORDS = 25           # also the number of neighbouring runs of which one is kept
LEAST_WORDS = 12         # shorter texts are phrases that anyone may write

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _slid(values: np.ndarray, least: bool) -> np.ndarray:
    """The least or greatest of every ``RUN_WORDS`` neighbouring values."""
    choose, width = np.minimum if least else np.maximum, 1
    while 2 * width <= RUN_WORDS:
        values, width = choose(values[:-width], values[width:]), 2 * width
    rest = RUN_WORDS - width
    return choose(values[:-rest], values[rest:]) if rest else values


def kept_runs(hashes: np.ndarray, rows: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of the runs that stand for their neighbourhood; words come text by text.

    A text with few runs keeps its smallest one, and a text shorter than a run is a run itself.
    """
    counts = np.bincount(rows, minlength=texts)
    firsts = np.cumsum(counts) - counts
    at, keys = [], []
    for width in range(LEAST_WORDS, RUN_WORDS):
        own = firsts[counts == width]
        if len(own):
            value = np.full(len(own), width, np.uint64)
            for k in range(width):
                value = value * _FACTOR + hashes[own + k]
            at.append(own), keys.append(mix(value))
    n = len(hashes) - RUN_WORDS + 1
    if n > 0:
        value = np.full(n, RUN_WORDS, np.uint64)
        for k in range(RUN_WORDS):
            value = value * _FACTOR + hashes[k:k + n]
        value = mix(value)
        kept = np.zeros(n, bool)
        if n >= RUN_WORDS:
            least = _slid(value, True)
            least[rows[:len(least)] != rows[2 * RUN_WORDS - 2:]] = 0       # reaches into the next text
            edge = np.zeros(RUN_WORDS - 1, np.uint64)
            kept = _slid(np.concatenate([edge, least, edge]), False) == value
            kept &= rows[:n] == rows[RUN_WORDS - 1:]
        for text in np.flatnonzero((counts >= RUN_WORDS) & (counts < 2 * RUN_WORDS - 1)):
            own = slice(firsts[text], firsts[text] + counts[text] - RUN_WORDS + 1)
            kept[own] = value[own] == value[own].min()
        at.append(np.flatnonzero(kept)), keys.append(value[kept])
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(at), np.concatenate(keys).view(np.int64)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end in text_chunks(batch.column(2)):
            part = batch.slice(first, end - first)
            hashes, rows, _, _ = placed_words(part.column(2))
            at, keys = kept_runs(hashes, rows, len(part))
            owner = rows[at]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner)), part.column(1).take(pa.array(owner)),
                 pa.array((at - np.searchsorted(rows, owner)).astype(np.int32)), pa.array(keys)],
                names=["row", "doc_id", "at", "key"])


def joined_runs(found: list[dict]) -> list[tuple[int, int, int, int]]:
    """``(owner, first word there, first word here, words up to the start of the last run)`` of whole shared stretches."""
    out: list[tuple[int, int, int, int]] = []
    for f in sorted(found, key=lambda f: (f["owner"], f["at"] - f["there"], f["at"])):
        if out:
            owner, there, at, reach = out[-1]
            if (owner, at - there) == (f["owner"], f["at"] - f["there"]) and f["at"] - at - reach <= RUN_WORDS:
                out[-1] = owner, there, at, f["at"] - at
                continue
        out.append((f["owner"], f["there"], f["at"], 0))
    return out


def _few_rows(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """The batches in slices: every run or passage of a list becomes a Python object of several hundred bytes."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_rows(batches):
        rows = [(row, *run) for row, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                for run in joined_runs(found)]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                                         names=["row", "owner", "there", "at", "reach"])


def _worded(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Number, word hashes, and first and end bytes of the words of each text."""
    for first, end in text_chunks(texts):
        hashes, rows, starts, ends = placed_words(texts.slice(first, end - first))
        cuts = np.searchsorted(rows, np.arange(end - first + 1))
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            yield first + k, hashes[a:b], starts[a:b], ends[a:b]


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of every wanted stretch, and the words around it."""
    for batch in _few_rows(batches):
        wanted, owners, rows = batch.column(1).to_pylist(), batch.column(2).to_pylist(), []
        for k, words, _, _ in _worded(batch.column(0)):
            words = words.view(np.int64)
            for w in wanted[k]:
                first, end = w["there"], w["there"] + w["reach"] + RUN_WORDS
                rows.append({"owner": owners[k], **w, "digest": xxhash.xxh3_128_digest(words[first:end].tobytes()),
                             "before": words[max(0, first - RUN_WORDS):first], "after": words[end:end + RUN_WORDS]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("owner", pa.int64()), ("there", pa.int64()), ("reach", pa.int64()), ("digest", pa.binary()),
            ("before", pa.list_(pa.int64())), ("after", pa.list_(pa.int64()))]))


def repeated_words(words: np.ndarray, passages: list[dict]) -> np.ndarray:
    """Which words of a text the given passages cover."""
    gone = np.zeros(len(words), bool)
    for p in passages:
        first, end = p["at"], min(len(words), p["at"] + p["reach"] + RUN_WORDS)
        if xxhash.xxh3_128_digest(words[first:end].tobytes()) != p["digest"]:
            continue
        for word in reversed(p["before"]):
            if not first or words[first - 1] != word:
                break
            first -= 1
        for word in p["after"]:
            if end == len(words) or words[end] != word:
                break
            end += 1
        gone[first:end] = True
    return gone


def without_words(text: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> tuple[str, int]:
    """The text without the marked words and the space after them, and how many lines or sentences lost words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[first] if first else 0])
        at = starts[end] if end < len(starts) else len(text)
    kept.append(text[at:])
    data, following = np.frombuffer(text, np.uint8), np.append(starts[1:], len(text))
    breaks = np.append(0, np.cumsum(data == 10))
    closed = np.isin(data[ends - 1], list(b".!?")) | (breaks[following] > breaks[ends])
    line = np.cumsum(closed) - closed
    return b"".join(kept).decode(), len(np.unique(line[gone]))


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_rows(batches):
        texts, removed = batch.column(1), np.zeros(len(batch), np.int64)
        touched = np.flatnonzero(pc.is_valid(batch.column(2)).to_numpy(zero_copy_only=False))
        if len(touched):
            some, new = texts.take(pa.array(touched)), []
            passages = batch.column(2).take(pa.array(touched)).to_pylist()
            for k, words, starts, ends in _worded(some):
                gone = repeated_words(words.view(np.int64), passages[k])
                text, removed[touched[k]] = without_words(some[k].as_py().encode(), starts, ends, gone)
                new.append(text)
            mask = np.zeros(len(batch), bool)
            mask[touched] = True
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(new, texts.type))
        yield pa.RecordBatch.from_arrays([batch.column(0), texts, pa.array(removed)], names=["rest", "text", "n_removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages taken out of ``text``.

    Needs ``doc_id`` and ``text``; other columns are kept, and ``n_removed`` counts the lines and sentences
    that lost words. Every passage stays in the document with the smallest ``doc_id`` that has it; no later
    one keeps 49 words in a row of it. A document that only repeats others keeps its row, with an empty
    text. Null texts stay null. Rows with equal id and text count as one document and are treated alike.
    """
    row = F.xxhash64("doc_id", "text")
    runs = saved(docs.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _keys, "row long, doc_id long, at int, key long"))
    firsts = saved(runs.groupBy("key").agg(F.min(F.struct("doc_id", "row", "at")).alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("key", F.col("first.row").alias("owner"), F.col("first.at").alias("there")))
    stretches = saved(runs.select("row", "at", "key").join(small_side(firsts, 1_000_000), "key").where("row <> owner")
                      .groupBy("row").agg(F.collect_list(F.struct("owner", "there", "at")).alias("found"))
                      .mapInArrow(_stretches, "row long, owner long, there long, at long, reach long"))
    wanted = saved(stretches.select("owner", "there", "reach").distinct().groupBy("owner").agg(
        F.collect_list(F.struct("there", "reach")).alias("wanted")))
    passages = saved(docs.select("text", row.alias("row")).join(small_side(wanted), F.col("row") == F.col("owner"))
                     .select("text", "wanted", "owner").mapInArrow(
        _passages, "owner long, there long, reach long, digest binary, before array<long>, after array<long>")
        .dropDuplicates(["owner", "there", "reach"]))
    later = stretches.join(small_side(passages, 50_000), ["owner", "there", "reach"]).groupBy(F.col("row").alias("_row")).agg(
        F.collect_list(F.struct("at", "reach", "digest", "before", "after")).alias("_passages"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    x = docs.select(rest.alias("rest"), "text", row.alias("_key")).join(later, F.col("_key") == F.col("_row"), "left")
    x = x.select("rest", "text", "_passages")
    schema = x.select("rest", "text").schema.add("n_removed", "long")
    x = x.mapInArrow(_cleaned, schema)
    return x.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns], "n_removed")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of a table folder without passages that earlier documents hold."""
    return without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
