"""How the tokens of two tokenizers line up, and which tokens correspond over a whole corpus.

Both tokenizers cut a text's bytes. Where cuts coincide, they close a group;
every token of the one side in a group is linked with every token of the other.
No token of either side reaches over a space that follows a non-space
character, so texts are taken apart there and each different piece is aligned
once per worker.

How many documents hold a pair linked is counted externally: pairs are
partitioned by the first side's id into compressed sorted runs, already summed
within a run, and runs are merged with a heap, in as many passes as their
number needs. Merged pairs come out ordered by the first side, so the highest
count of each of its tokens is known as soon as the next token begins. The
counts then go back to the documents: those of the most frequent pairs by
broadcast, the others by a join.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved

PARTS = 256                  # radix of the first side's ids
RUN_PAIRS = 1 << 21          # pairs sorted in memory at a time
FAN_IN = 64                  # runs merged at a time
FREQUENT = 500_000           # pairs, about, whose counts are broadcast: 16 bytes each
MOST_KNOWN = 100_000         # different pieces remembered per worker, and as many older ones

_CUT = re.compile(r"(?<=\S)(?= )")
_BLOCK = 1 << 13             # pairs of a run that are decompressed at a time

Piece = tuple[int, str, bytes]


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Side:
    """A tokenizer's ids: the bytes that they stand for, and their decimal digits within and at the end of a group."""

    def __init__(self, content: list[bytes], closing: str) -> None:
        self.content = content
        self.sizes = np.array(list(map(len, content)), np.int64)
        self.inner = np.array([f"{i}," for i in range(len(content))], object)
        self.last = np.array([f"{i}{closing}" for i in range(len(content))], object)

    def bytes_of(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.content.__getitem__, ids))


def aligned_pieces(a: list[list[int]], left: Side, b: list[list[int]], right: Side) -> list[Piece]:
    """Of each piece of text: number of tokens of the first side, the groups as text, and the linked pairs as bytes."""
    sides = []
    for ids, side in ((a, left), (b, right)):
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        sides.append((flat, counts, np.cumsum(side.sizes[flat])))
    (flat_a, n_a, ends_a), (flat_b, n_b, ends_b) = sides       # pieces end at the same byte on both sides
    cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
    after_a, after_b = np.cumsum(size_a), np.cumsum(size_b)
    # In the text of a group, the tokens of the first side come first.
    digits = np.empty(len(flat_a) + len(flat_b), object)
    at_a, at_b = np.arange(len(flat_a)), np.arange(len(flat_b))
    digits[at_a + (after_b - size_b)[group_a]] = np.where(at_a + 1 == after_a[group_a], left.last[flat_a], left.inner[flat_a])
    digits[at_b + after_a[group_b]] = np.where(at_b + 1 == after_b[group_b], right.last[flat_b], right.inner[flat_b])
    # Every token of the first side meets all those of the other in its group.
    often = size_b[group_a]
    first = np.cumsum(often) - often
    other = np.arange(often.sum()) + np.repeat((after_b - size_b)[group_a] - first, often)
    links = (np.repeat(flat_a, often) << 32 | flat_b[other]).tobytes()
    digits = digits.tolist()
    end_a, end_b = np.cumsum(n_a), np.cumsum(n_b)
    found, at, link = [], 0, 0
    for n, end, to in zip(n_a.tolist(), (end_a + end_b).tolist(), (8 * (first + often)[end_a - 1]).tolist()):
        found.append((n, "".join(digits[at:end]), links[link:to]))
        at, link = end, to
    return found


def piece_aligner(byte_level_file: str, sentence_piece_file: str) -> Callable[[set[str]], dict[str, Piece | None]]:
    """Aligns pieces of text, each beginning with a space, with a byte-level BPE file and a sentencepiece model.

    A piece that one of them does not give back byte for byte has no alignment.
    """
    import sentencepiece
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    first = Tokenizer.from_file(byte_level_file)
    first.encode_special_tokens = True
    alphabet, content = byte_level_alphabet(), [b""] * first.get_vocab_size()
    for token, i in first.get_vocab(with_added_tokens=False).items():
        if all(c in alphabet for c in token):
            content[i] = bytes(alphabet[c] for c in token)
    left = Side(content, "|")
    second = sentencepiece.SentencePieceProcessor(model_file=sentence_piece_file)
    names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
    right = Side([bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()
                  for i, name in enumerate(names)], ";")
    space = second.piece_to_id("▁")

    def align(pieces: set[str]) -> dict[str, Piece | None]:
        ordered = list(pieces)
        a = [x.ids for x in first.encode_batch_fast(ordered, add_special_tokens=False)]
        # The model puts a space before what it is given; an empty text alone gets none.
        b = [x or [space] for x in second.encode([p[1:] for p in ordered], num_threads=1)]
        whole = [True] * len(ordered)
        expected = "".join(ordered).encode()
        if any(side.bytes_of(chain.from_iterable(ids)) != expected for ids, side in ((a, left), (b, right))):
            whole = [left.bytes_of(x) == right.bytes_of(y) == p.encode() for x, y, p in zip(a, b, ordered)]
            a, b = list(compress(a, whole)), list(compress(b, whole))
        found = aligned_pieces(a, left, b, right) if a else []
        return dict.fromkeys(ordered) | dict(zip(compress(ordered, whole), found))
    return align


def _aligned_texts(byte_level_file: str, sentence_piece_file: str):
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, known, before = piece_aligner(byte_level_file, sentence_piece_file), {}, {}
        for batch in batches:
            for k in range(0, len(batch), 256):
                part = batch.slice(k, 256)
                split = [_CUT.split(" " + text) if text else [] for text in part.column(2).to_pylist()]
                missing = set(chain.from_iterable(split)).difference(known)
                if len(known) + len(missing) > MOST_KNOWN:      # what is still in use comes back from the older half
                    known, before = {}, known
                    missing = set(chain.from_iterable(split))
                again = missing & before.keys()
                known |= {piece: before[piece] for piece in again}
                known |= align(missing - again)
                numbers, digests, pairs, times, ends = [], [], [], [], [0]
                for pieces in split:
                    found = [known[p] for p in pieces]
                    if not found or None in found:
                        found = []
                    n_a, groups, links = zip(*found) if found else ((), (), ())
                    groups, links = "".join(groups), np.frombuffer(b"".join(links), np.int64)
                    n_groups, first = groups.count(";"), sum(n_a)
                    numbers.append([first, groups.count(",") + 2 * n_groups - first, n_groups, len(links)])
                    digests.append(sha256(groups[:-1].encode()).hexdigest() if found else "")
                    own, often = np.unique(links, return_counts=True)
                    pairs.append(own)
                    times.append(often)
                    ends.append(ends[-1] + len(own))
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *[pa.array([n[c] for n in numbers], pa.int64()) for c in range(4)],
                     pa.array(digests, pa.string()), pa.ListArray.from_arrays(ends, np.concatenate(pairs)),
                     pa.ListArray.from_arrays(ends, np.concatenate(times).astype(np.int32))],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
    return aligned


def packed_run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs with their counts as compressed blocks, each after its length."""
    pack, out = zstandard.ZstdCompressor(level=3).compress, []
    for k in range(0, len(pairs), _BLOCK):
        block = pack(np.diff(pairs[k:k + _BLOCK], prepend=np.int64(0)).tobytes() + counts[k:k + _BLOCK].tobytes())
        out += [len(block).to_bytes(4, "little"), block]
    return b"".join(out)


def opened_run(run: bytes) -> Iterator[tuple[int, int]]:
    unpack, at = zstandard.ZstdDecompressor().decompress, 0
    while at < len(run):
        size = int.from_bytes(run[at:at + 4], "little")
        block = np.frombuffer(unpack(run[at + 4:at + 4 + size]), np.int64).reshape(2, -1)
        yield from zip(np.cumsum(block[0]).tolist(), block[1].tolist())
        at += 4 + size


def merged_runs(runs: list[bytes]) -> Iterator[tuple[int, int]]:
    """The pairs of all runs in order, with their counts added up."""
    for pair, found in groupby(heapq.merge(*map(opened_run, runs)), key=lambda x: x[0]):
        yield pair, sum(n for _, n in found)


_RUNS = "part int, run long, data binary"


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def runs() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        part = (pairs >> 32) % PARTS
        order = np.argsort(part, kind="stable")
        pairs, counts, part = pairs[order], counts[order], part[order]
        parts = np.unique(part)
        cuts = [*np.searchsorted(part, parts), len(part)]
        number = int(np.random.default_rng().integers(1 << 62))      # only spreads runs over merging tasks
        return pa.RecordBatch.from_arrays(
            [pa.array(parts.astype(np.int32)), pa.array([number] * len(parts), pa.int64()),
             pa.array([packed_run(pairs[a:b], counts[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
            names=["part", "run", "data"])

    for batch in batches:
        held.append(batch.column(0).flatten().to_numpy())
        size += len(held[-1])
        if size >= RUN_PAIRS:
            yield runs()
            held, size = [], 0
    if size:
        yield runs()


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], list[bytes]]]:
    """The runs of each ``(part, run)``, which come one after the other."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
    for key, found in groupby(rows, key=lambda row: row[:2]):
        yield key, [row[2] for row in found]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (part, run), runs in _groups(batches):
        pairs, counts = np.array(list(merged_runs(runs)), np.int64).T
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([run]), pa.array([packed_run(pairs, counts)])],
                                         names=["part", "run", "data"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of merged pairs; those of one first token, at most the other vocabulary, are held until its maximum is known."""
    for _, runs in _groups(batches):
        pairs, counts, best = [], [], []
        for _, found in groupby(merged_runs(runs), key=lambda x: x[0] >> 32):
            own = list(found)
            most = max(n for _, n in own)
            pairs += [p for p, _ in own]
            counts += [n for _, n in own]
            best += [n == most for _, n in own]
            if len(pairs) >= 1 << 16:
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts), pa.array(best)], ["pair", "n", "best"])
                pairs, counts, best = [], [], []
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts), pa.array(best)], ["pair", "n", "best"])


def pair_counts(pairs: DataFrame) -> DataFrame:
    """``pair, n, best`` from a column of arrays of different pairs: how many arrays hold a pair, and whether
    no other pair of the same first token is in more."""
    runs = saved(pairs.mapInArrow(_sorted_runs, _RUNS))
    number = runs.select("run").distinct().count()
    while True:
        groups = -(-number // FAN_IN)
        dealt = runs.select("part", F.pmod("run", F.lit(groups)).alias("run"), "data").repartition("part", "run") \
            .sortWithinPartitions("part", "run")
        if groups <= 1:
            return saved(dealt.mapInArrow(_counted, "pair long, n long, best boolean"))
        runs, number = saved(dealt.mapInArrow(_merged, _RUNS)), groups


def aligned_tokens(docs: DataFrame, byte_level_file: str, sentence_piece_file: str) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored): how its tokens line up.

    ``n_a, n_b`` count the tokens of both sides, ``n_groups`` the groups between common cuts and ``n_links`` the
    linked token occurrences. A pair's count is the number of rows that hold it linked; ``count_sum`` adds it up
    over the links, and ``n_best`` counts links whose count is the highest of their first token. ``groups_sha256``
    digests the ids of all groups. Null and empty texts, and texts that a tokenizer does not give back byte for
    byte, have zeros and an empty digest. Repeated rows count each for itself.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = saved(rows.mapInArrow(
        _aligned_texts(byte_level_file, sentence_piece_file),
        "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pairs array<long>, times array<int>"), "zstd")
    counts = pair_counts(texts.select("pairs"))
    share = min(1.0, FREQUENT / max(1, counts.count()))
    least = counts.select(F.percentile_approx("n", 1 - share, 100_000)).first()[0] if share < 1 else 0
    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select(
        "row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    links = links.join(F.broadcast(counts.where(F.col("n") > least)), "pair", "left")

    def summed(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                        F.sum(F.col("times") * F.col("n")).alias("count_sum"))

    sums = summed(links.where("n is not null"))
    if share < 1:
        rare = links.where("n is null").select("row", "pair", "times").join(counts.where(F.col("n") <= least), "pair")
        sums = sums.unionByName(summed(rare)).groupBy("row").agg(
            F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return texts.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of all documents of a table folder; ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
