"""Periodic runs of words, found by uniting suffixes from the longest common prefix down.

A run is a stretch of words that repeats itself with some period, at least
twice and over at least twelve words, and that no neighbouring word extends.
The suffixes of a text are sorted, and neighbours in that order are united from
the longest common prefix (LCP) to the shortest, as Kruskal's algorithm takes
edges. Every class keeps its positions in order. Two positions that become
neighbours within a class, no further apart than the LCP that united them, are
one period apart in a run; all seeds with the same end and period belong to one
run, which starts at the first of them. Texts without a repeated stretch of six
words hold no run and are not sorted.

Words are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotbook.llm.words import mix, placed_words, text_chunks

LEAST_WORDS = 12         # of a run; its positions then share at least half as many words

_FACTOR = 0x9E3779B97F4A7C15
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _repeating_texts(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which words stand in a text that holds some stretch of half a shortest run twice."""
    width, n = LEAST_WORDS // 2, len(words) - LEAST_WORDS // 2 + 1
    if n < 2:
        return np.zeros(len(words), bool)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * np.uint64(_FACTOR) + words[k:k + n]
    at = np.flatnonzero(rows[:n] == rows[width - 1:])
    at = at[np.argsort(value[at])]
    twice = at[1:][value[at[1:]] == value[at[:-1]]]
    return np.isin(rows, rows[twice])


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Positions in the order of the suffixes that start there, by doubling the compared length."""
    rank = np.unique(words, return_inverse=True)[1]
    order = np.argsort(rank, kind="stable")
    sizes = np.bincount(rank)
    rank = (np.cumsum(sizes) - sizes)[rank]                  # the place of the first suffix of its group
    places, step = np.flatnonzero((sizes > 1).repeat(sizes)), 1
    while len(places):
        at = order[places]
        after = np.where(at + step < len(words), rank[np.minimum(at + step, len(words) - 1)], -1)
        group = rank[at]
        sort = np.lexsort((after, group))
        at, after, group = at[sort], after[sort], group[sort]
        order[places] = at
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (group[1:] != group[:-1]) | (after[1:] != after[:-1])
        firsts = np.flatnonzero(new)
        rank[at] = places[firsts[:-1]].repeat(np.diff(firsts))
        places = places[~(new[:-1] & new[1:])]
        step *= 2
    return order


def common_lengths(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common, by bisection over hashes of prefixes."""
    n = len(words)
    up = np.full(n + 1, _FACTOR, np.uint64)
    down = np.full(n + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * up[:n])])
    equal, most = np.zeros(len(a), np.int64), n - np.maximum(a, b)
    while True:
        open_pairs = np.flatnonzero(equal < most)
        if not len(open_pairs):
            return equal
        x, y, low, high = a[open_pairs], b[open_pairs], equal[open_pairs], most[open_pairs]
        # Short common prefixes are the rule, so the tried length grows from one word by doubling.
        tried = np.minimum(np.maximum(2 * low, 1), low + (high - low + 1) // 2)
        same = (sums[x + tried] - sums[x]) * down[x] == (sums[y + tried] - sums[y]) * down[y]
        equal[open_pairs] = np.where(same, tried, low)
        most[open_pairs] = np.where(same, high, tried - 1)


def seeds(a: list[int], b: list[int], lengths: list[int]) -> list[tuple[int, int, int]]:
    """``(position, period, end)`` of runs, from neighbouring suffixes by falling common length."""
    classes: dict[int, list[int]] = {}
    found = []
    for x, y, length in zip(a, b, lengths):
        large, small = classes.get(x) or [x], classes.get(y) or [y]
        if len(large) < len(small):
            large, small = small, large
        classes[x] = classes[y] = large
        if len(small) == 1:
            joined = small
        else:
            joined = set(small)
            for position in small:
                classes[position] = large
        for position in small:
            insort(large, position)
        for position in small:
            at = bisect_left(large, position)
            if at and large[at - 1] not in joined:
                before = large[at - 1]
                if position - before <= length:
                    found.append((before, position - before, position + length))
            if at + 1 < len(large) and large[at + 1] not in joined:
                after = large[at + 1]
                if after - position <= length:
                    found.append((position, after - position, after + length))
    return found


def runs_of(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """First word, length and period of all runs, by first word and period; words come text by text."""
    none = np.zeros((0, 3), np.int64)
    at = np.flatnonzero(_repeating_texts(words, rows))
    if not len(at):
        return none
    words = mix(words[at] ^ mix(rows[at].astype(np.uint64) + np.uint64(1)))      # texts have no word in common
    order = suffix_order(words)
    a, b = order[:-1], order[1:]
    length = common_lengths(words, a, b)
    ranked = np.argsort(-length, kind="stable")[:np.count_nonzero(length >= LEAST_WORDS // 2)]
    found = seeds(a[ranked].tolist(), b[ranked].tolist(), length[ranked].tolist())
    if not found:
        return none
    start, period, end = np.array(found, np.int64).T
    order = np.lexsort((start, period, end))
    start, period, end = start[order], period[order], end[order]
    first = np.ones(len(start), bool)
    first[1:] = (end[1:] != end[:-1]) | (period[1:] != period[:-1])
    start, period, end = start[first], period[first], end[first]
    long = end - start >= np.maximum(LEAST_WORDS, 2 * period)
    found = np.stack([at[start], end - start, period], 1)[long]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapsed(text: bytes, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> str:
    """The words of a text joined by one space, without those that repeat a run's first period."""
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    if not len(kept):
        return ""
    # A kept word takes the space before it along, but for the first one.
    bytes_at = np.zeros(len(text) + 1, np.int8)
    begins = starts[kept].copy()
    begins[1:] -= 1
    np.add.at(bytes_at, begins, 1)
    np.add.at(bytes_at, ends[kept], -1)
    data = np.frombuffer(text, np.uint8)[np.cumsum(bytes_at[:-1], dtype=np.int8) > 0]
    return np.where((data >= 9) & (data <= 13), np.uint8(32), data).tobytes().decode()


def _texts_with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end in text_chunks(batch.column(1)):
            part = batch.slice(first, end - first)
            words, rows, starts, ends = placed_words(part.column(1), scripts=False)
            runs = runs_of(words, rows)
            cuts = np.searchsorted(rows, np.arange(len(part) + 1))
            of_text = np.searchsorted(runs[:, 0], cuts)
            texts = []
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                own = runs[of_text[k]:of_text[k + 1]]
                own[:, 0] -= a
                texts.append(collapsed(part.column(1)[k].as_py().encode(), starts[a:b], ends[a:b], own) if b > a else "")
            fields = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(runs[:, k])) for k in range(3)], fields=list(_RUN))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), fields), pa.array(texts, pa.string())],
                names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``runs`` lists ``start, length, period`` of every run in words from 0, by start and period. ``collapsed``
    is the text's words joined by one space, without the words that a run holds after its first period.
    Null, empty and blank texts have no runs and an empty ``collapsed``; repeated rows come back each for
    itself. A text is worked on whole, in one task, with memory in proportion to its length.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _texts_with_runs, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per text of ``periodic_runs``: the number of runs, the longest one, and digests of runs and words."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
