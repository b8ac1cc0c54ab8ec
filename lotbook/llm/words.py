"""Words and word shingles of whole texts.

A word is a run of characters other than space and the control characters
tab to carriage return. The column functions run inside Spark's own engine;
the array functions hash every word of an Arrow batch at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
SPACE_RUN = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

_PRIME = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 18       # hashed at a time; a longer word makes a longer block
_NO_SPACE = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])
_LETTER = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def word_array(text: Column) -> Column:
    """The words of a text in order; none for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(word_array(text)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of about a megabyte of text, so that memory does not follow the batch size."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total, first = 0, 0
    for i, size in enumerate(sizes):
        total += int(size)
        if total >= _CHUNK_BYTES:
            yield first, i + 1
            total, first = 0, i + 1
    if first < len(sizes):
        yield first, len(sizes)


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        base = np.full(n, _PRIME, np.uint64)
        inverse = np.full(n, pow(_PRIME, -1, 1 << 64), np.uint64)
        base[0] = inverse[0] = 1
        _powers["up"], _powers["down"] = np.cumprod(base), np.cumprod(inverse)
    return _powers["up"], _powers["down"]


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each begins; one offset more than texts."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    start, n = int(offsets[0]), int(offsets[-1] - offsets[0])
    return np.frombuffer(texts.buffers()[2], np.uint8)[start:start + n] if n else np.zeros(0, np.uint8), offsets - start


def _blocks(data: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges that end between words, so that memory follows the block and not the text."""
    first = 0
    while first < len(data):
        end = min(len(data), first + _BLOCK_BYTES)
        while end < len(data) and inside[data[end]]:
            gaps = np.flatnonzero(~inside[data[end:end + 4096]])
            end = end + int(gaps[0]) if len(gaps) else min(len(data), end + 4096)
        yield first, end
        first = end


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``values``, which depends on its content alone."""
    up, down = _power_tables(max(len(values) + 1, _BLOCK_BYTES + 1))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, letters_only: bool = False, stem: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z lower-cased, and the row that it stands in.

    With ``letters_only``, ASCII punctuation separates words too. With ``stem``, only the first bytes
    of a word count, so many.
    """
    data, offsets = _text_bytes(texts)
    wordly = _LETTER if letters_only else _NO_SPACE
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, end in _blocks(data, wordly):
        block, n = data[first:end], end - first
        edges = offsets[np.searchsorted(offsets, first):np.searchsorted(offsets, end, "right")] - first
        inside = wordly[block]
        before, after = np.zeros(n, bool), np.zeros(n, bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[edges[edges < n]] = False
        after[edges[edges > 0] - 1] = False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        owners.append(np.searchsorted(offsets, starts + first, "right") - 1)
        if stem:
            ends = np.minimum(ends, starts + stem)
        lower = block.astype(np.uint64)
        lower[(block >= 65) & (block <= 90)] += np.uint64(32)
        found.append(_span_hashes(lower, starts, ends))
    return np.concatenate(found), np.concatenate(owners)


def _written_alone(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes, and all bytes, of characters in scripts without spaces: Han, Kana, Thai, Lao, Tibetan, Burmese, Khmer."""
    after = np.append(data[1:], np.uint8(0))
    four = (data == 0xF0) & (after >= 0xA0)
    lead = ((data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (after >= 0xB8)
            | (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >= 0x9E) & (after <= 0x9F)) | four)
    every = lead.copy()
    every[1:] |= lead[:-1]
    every[2:] |= lead[:-2]
    every[3:] |= four[:-3]
    return lead, every


def placed_words(texts: pa.Array, scripts: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, first byte and end byte (within its text) of every word, as it is written.

    With ``scripts``, every character of a script without spaces counts as a word.
    """
    data, offsets = _text_bytes(texts)
    found = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for first, end in _blocks(data, _NO_SPACE):
        block, n = data[first:end], end - first
        edges = offsets[np.searchsorted(offsets, first):np.searchsorted(offsets, end)] - first
        inside, opens = _NO_SPACE[block], np.ones(n, bool)
        opens[1:] = ~inside[:-1]
        if scripts and block.max() >= 0xE0:
            lead, every = _written_alone(block)
            opens |= lead
            opens[1:] |= every[:-1] & ~every[1:]
        opens[edges] = True
        closes = np.ones(n, bool)
        closes[:-1] = opens[1:] | ~inside[1:]
        starts, ends = np.flatnonzero(inside & opens), np.flatnonzero(inside & closes) + 1
        rows = np.searchsorted(offsets, starts + first, "right") - 1
        within = first - offsets[rows]
        found.append((_span_hashes(block.astype(np.uint64), starts, ends), rows, starts + within, ends + within))
    return tuple(np.concatenate([f[k] for f in found]) for k in range(4))


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct five-word shingles of each text, sorted within it, and their row.

    A text of one to four words has its whole word sequence as its only shingle.
    """
    hashes, rows = word_hashes(texts)
    counts = np.bincount(rows, minlength=len(texts)) if len(rows) else np.zeros(len(texts), np.int64)
    firsts = np.cumsum(counts) - counts
    m = np.uint64(_PRIME)
    found, owners = [], []
    for width in range(1, SHINGLE_WORDS + 1):
        if width < SHINGLE_WORDS:
            at = firsts[counts == width]
        else:
            n = len(hashes) - width + 1
            at = np.flatnonzero(rows[:n] == rows[width - 1:]) if n > 0 else np.zeros(0, np.int64)
        if len(at):
            value = np.full(len(at), width, np.uint64)
            for k in range(width):
                value = value * m + hashes[at + k]
            found.append(mix(value))
            owners.append(rows[at])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], owner[new]
