"""Packing tokenised documents into sequences of one length.

Whole windows of long documents fill sequences by themselves. For what is left
of each document, combinations of two or three lengths that fill a window
exactly are enumerated; non-negative least squares finds how often to repeat
each so that the combinations use up the histogram of lengths. The counts are
rounded down, and the rest is packed greedily: first into any combination that
still fits, then end to end, cut where a window ends. The plan depends on the
histogram alone, which has one number per length; documents find their place
from their length and their number among equals.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved, small_side
from lotbook.llm.words import text_chunks

WINDOW = 2048
END_ID = 1
GRID = 64                # of combinations of three lengths, two are multiples of this
STEPS = 2000             # of the least-squares solver
CACHED_WORDS = 1_000_000

JOINED_WORDS = 1000      # encoded as one text

# Punctuation after a letter begins a new pre-token, as it would after a space.
_MARK = r"([a-zà-öø-ÿ])([!-/:-@\[-`{-~])"
_LETTERS = "^[a-zà-öø-ÿ]+$"


def _split(texts: pa.Array) -> pa.Array:
    """Lists of words that the tokenizer gives the same ids alone as in the text.

    Lower case and separate punctuation only make for fewer different words; texts that may hold special
    strings, which are told apart by case, keep theirs.
    """
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), _MARK, r"\1 \2")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, plain))


def _flat_ids(found: list) -> np.ndarray:
    return np.fromiter(chain.from_iterable(x.ids for x in found), np.uint32)


class WordIds:
    """The ids of every word met so far, each word encoded once.

    ``last`` tells of each id whether it ends a pre-token. A word of letters alone is one pre-token, so many of
    them are encoded as one text and told apart by their last ids.
    """

    def __init__(self, model, last: np.ndarray) -> None:
        self.model, self.last = model, last
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count(1).__next__)      # 0 is the end of a document
        self.ids, self.sizes = np.array([END_ID], np.uint32), np.ones(1, np.int64)

    def numbered(self, words: pa.Array) -> np.ndarray:
        """The number of each of these different words: its place in ``sizes``, and in order of ``ids``."""
        if len(self.numbers) > CACHED_WORDS:
            self._clear()
        known = len(self.sizes)
        letters = pc.match_substring_regex(words, _LETTERS)
        # New words are numbered in the order in which they are encoded: those of letters first.
        order = np.argsort(~letters.to_numpy(zero_copy_only=False), kind="stable")
        found = np.empty(len(words), np.int64)
        in_order = words.to_numpy(zero_copy_only=False)[order].tolist()
        found[order] = np.fromiter(map(self.numbers.__getitem__, in_order), np.int64, len(words))
        new = pa.array(found >= known)
        joined, single = words.filter(pc.and_(new, letters)), words.filter(pc.and_(new, pc.invert(letters)))
        bounds = pa.array([*range(0, len(joined), JOINED_WORDS), len(joined)], pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(bounds, joined), " ").to_pylist()
        ids = _flat_ids(self.model.encode_batch_fast(texts, add_special_tokens=False))
        others = self.model.encode_batch_fast(single.to_pylist(), add_special_tokens=False)
        self.sizes = np.concatenate([self.sizes, np.diff(np.flatnonzero(self.last[ids]), prepend=-1),
                                     np.fromiter(map(len, others), np.int64, len(others))])
        self.ids = np.concatenate([self.ids, ids, _flat_ids(others)])
        return found


def _document_ids(texts: pa.Array, known: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each with its end id, one after the other, and how many each has."""
    lists = _split(pc.fill_null(texts, ""))
    words = lists.flatten().dictionary_encode()
    numbers = known.numbered(words.dictionary)
    offsets = lists.offsets.to_numpy()[1:] - lists.offsets[0].as_py()
    at = np.insert(numbers[words.indices.to_numpy()], offsets, 0)
    n = known.sizes[at]
    ends = np.cumsum(n)
    ids = known.ids[np.repeat((np.cumsum(known.sizes) - known.sizes)[at] - (ends - n), n) + np.arange(ends[-1])]
    return ids, np.diff(ends[offsets + np.arange(len(offsets))], prepend=0)


def _last_ids(tokenizer: str) -> np.ndarray:
    """Whether each id of a word tokenizer ends a pre-token."""
    model = json.loads(tokenizer)["model"]
    last = np.zeros(max(model["vocab"].values()) + 1, bool)
    last[[i for token, i in model["vocab"].items() if token.endswith(model["end_of_word_suffix"])]] = True
    return last


def _tokenised(tokenizer: str, window: int):
    last = _last_ids(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = WordIds(Tokenizer.from_str(tokenizer), last)       # of this task alone: Python workers outlive it
        part = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, np.int64)
        names = ["doc_id", "start", "length", "part", "number", "doc_tokens", "ids"]
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                ids, totals = _document_ids(batch.column(1).slice(first, end - first), known)
                pieces = -(-totals // window)
                row = np.repeat(np.arange(len(totals)), pieces)
                start = (np.arange(len(row)) - (np.cumsum(pieces) - pieces)[row]) * window
                length = np.minimum(window, totals[row] - start)
                # Pieces of one length are numbered in order.
                order = np.argsort(length, kind="stable")
                times = np.bincount(length, minlength=window + 1)
                number = np.empty(len(row), np.int64)
                number[order] = np.arange(len(row)) + (seen - (np.cumsum(times) - times))[length[order]]
                seen += times
                bounds = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, end - first).take(pa.array(row)), pa.array(start), pa.array(length),
                    pa.array(np.full(len(row), part, np.int64)), pa.array(number), pa.array(totals[row]),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])],
                    names=names)
    return cut


def combinations(window: int = WINDOW) -> np.ndarray:
    """Rows of three lengths that add up to the window; a pair has 0 as its third."""
    pairs = [(a, window - a, 0) for a in range(1, window // 2 + 1)]
    step = max(1, min(GRID, window // 8))
    triples = {tuple(sorted((a, b, window - a - b), reverse=True)) for a in range(step, window, step)
               for b in range(step // 2, window - a, step) if window - a - b > 0}
    return np.array(pairs + sorted(triples), np.int64)


def repeat_counts(histogram: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """How often to repeat each combination: non-negative least squares, rounded, never beyond the histogram."""
    slots = len(histogram)
    used = (choices > 0).astype(float)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(choices.ravel(), (used * x[:, None]).ravel(), slots)

    # Accelerated projected gradient; the step is one over a bound of the largest eigenvalue.
    rate = 1 / max(1.0, 3 * lengths(np.ones(len(choices))).max())
    x = y = np.zeros(len(choices))
    momentum = 1.0
    for _ in range(STEPS):
        new = np.maximum(0, y - rate * ((lengths(y) - histogram)[choices] * used).sum(1))
        after = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        x, y, momentum = new, new + (momentum - 1) / after * (new - x), after
    left, counts = histogram.astype(np.int64).copy(), np.zeros(len(choices), np.int64)
    for wanted in (np.floor(x + 1e-6).astype(np.int64), np.full(len(choices), np.iinfo(np.int64).max)):
        for c in np.argsort(-x, kind="stable"):
            size, times = np.unique(choices[c][choices[c] > 0], return_counts=True)
            n = min(int(wanted[c]), int((left[size] // times).min()))
            if n > 0:
                counts[c] += n
                left[size] -= n * times
    return counts


def window_plan(histogram: np.ndarray, window: int = WINDOW) -> list[tuple]:
    """``(length, first number, end number, first sequence, offset, stream position)`` of every place for pieces.

    In a place with a stream position, pieces follow each other and are cut where windows end; in
    the others, each piece lies in the next sequence, at the same offset.
    """
    choices = combinations(window)
    taken, rows, sequence = np.zeros(window + 1, np.int64), [], 0
    for combination, n in zip(choices, repeat_counts(np.append(histogram[:window], 0), choices)):
        offset = 0
        for length in combination[combination > 0] if n else ():
            rows.append((int(length), int(taken[length]), int(taken[length] + n), sequence, offset, None))
            taken[length] += n
            offset += int(length)
        sequence += int(n)
    rows.append((window, 0, int(histogram[window]), sequence, 0, None))
    sequence += int(histogram[window])
    position = 0
    for length in np.flatnonzero(taken[:window] < histogram[:window]):
        rows.append((int(length), int(taken[length]), int(histogram[length]), sequence, 0, position))
        position += int(length * (histogram[length] - taken[length]))
    return rows


def packed(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` per piece of every document.

    ``ids`` holds little-endian 32-bit ids. A document is its tokens and an end id, so null and empty
    texts are one token long. Repeated rows are packed each for itself. Only the last of the
    sequences laid end to end can be short; a reader pads it to the window, unless its length is a
    power of two.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    pieces = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _tokenised(tokenizer, window),
        "doc_id long, start long, length long, part long, number long, doc_tokens long, ids binary"), "zstd")
    parts = saved(pieces.groupBy("length", "part").count())
    histogram = np.zeros(window + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("count").alias("n")).collect():     # one row per length
        histogram[row["length"]] = row["n"]
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = saved(parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    places = docs.sparkSession.createDataFrame(
        window_plan(histogram, window), "_length long, _from long, _to long, _sequence long, _offset long, _stream long")
    x = pieces.join(small_side(parts), ["length", "part"]).withColumn("number", F.col("number") + F.col("_before"))
    x = x.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("number") >= F.col("_from"))
               & (F.col("number") < F.col("_to")))
    at = F.col("_stream") + (F.col("number") - F.col("_from")) * F.col("length")
    room = F.least("length", window - F.pmod(at, F.lit(window)))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("skip"), F.col("length").alias("size"), (
        F.col("_sequence") + F.col("number") - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset")))
    cut = F.array(
        F.struct(F.lit(0).cast("long").alias("skip"), room.alias("size"),
                 (F.col("_sequence") + F.floor(at / window)).alias("sequence_id"), F.pmod(at, F.lit(window)).alias("offset")),
        F.struct(room.alias("skip"), (F.col("length") - room).alias("size"),
                 (F.col("_sequence") + F.floor(at / window) + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")))
    x = x.withColumn("_piece", F.explode(F.when(F.col("_stream").isNull(), whole).otherwise(cut))).where("_piece.size > 0")
    return x.select("doc_id", (F.col("start") + F.col("_piece.skip")).alias("start"), F.col("_piece.size").alias("length"),
                    "doc_tokens", "_piece.sequence_id", "_piece.offset", F.substring(
                        F.col("ids"), (4 * F.col("_piece.skip") + 1).cast("int"), (4 * F.col("_piece.size")).cast("int")).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of a table folder's documents lies; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    x = packed(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(folder, "word_bpe_49k.json"))
    return x.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
