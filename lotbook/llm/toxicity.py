"""Toxicity scores by a small convolutional text classifier, trained with numpy.

Words are hashed to embeddings, each the sum of one for the whole word and one
for its first letters, so that inflected forms share theirs. Filters over one, two and three neighbouring
words respond to them, the strongest response of each filter in the whole text
is kept, and a logistic layer turns these into a score. Thresholds are
calibrated for each language, which is told from the words too, so that a
calibrated score of 0.5 is the best cut in every language. The text is the
only input of a score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved, small_side
from lotbook.llm.words import text_chunks, word_hashes

TRAINING_ROWS = 8000     # labelled documents collected for training, at most
BUCKETS = 1 << 15        # hashed words, and as many hashed stems
STEM_BYTES = 5
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
EPOCHS, BATCH, RATE = 8, 64, 0.01
RARE_TEXTS = 10          # texts' worth of doubt in a word's first embedding


class Classifier:
    """A text is an array with two ids per word, its word and its stem. Id -1, no word, separates texts."""

    def __init__(self, words: list[np.ndarray], toxic: np.ndarray, languages: list[str | None]):
        draw = np.random.default_rng(7)
        held = draw.random(len(words)) < 0.25
        self.embedding = draw.normal(0, 0.05, (2 * BUCKETS + 1, SIZE)).astype(np.float32)
        # The first dimension starts as the log-odds of a word among toxic texts.
        counts = np.zeros((2, 2 * BUCKETS + 1))
        for w, y, out in zip(words, toxic, held):
            if not out:
                counts[int(y), np.unique(w)] += 1
        usual = np.clip(toxic[~held].mean() if (~held).any() else 0.5, 0.01, 0.99)
        share = (counts[1] + RARE_TEXTS * usual) / (counts.sum(0) + RARE_TEXTS)
        self.embedding[:, 0] = np.log(share / (1 - share)) - np.log(usual / (1 - usual))
        self.embedding[-1] = 0
        self.filters = {w: draw.normal(0, 0.1, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
        for w in WIDTHS:
            self.filters[w][:, 0] = np.abs(self.filters[w][:, 0]) + 0.5 / w
        self.weights = np.full(len(WIDTHS) * FILTERS, 2 / (len(WIDTHS) * FILTERS), np.float32)
        self.bias = np.float32(-4)
        self._train([w for w, out in zip(words, held) if not out], toxic[~held].astype(np.float32))
        self._calibrate(words, toxic, held, languages)

    def _responses(self, vectors: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest response of every filter in each text, and all responses."""
        pooled, full = [], []
        for w in WIDTHS:
            total = vectors @ self.filters[w][0]
            for k in range(1, w):
                total[:-k] += vectors[k:] @ self.filters[w][k]
            full.append(total)
            pooled.append(np.maximum(np.maximum.reduceat(total, starts), 0))
        return np.concatenate(pooled, 1), full

    def _train(self, words: list[np.ndarray], toxic: np.ndarray) -> None:
        draw, seen = np.random.default_rng(11), {}

        def step(name: str, value: np.ndarray, gradient: np.ndarray) -> None:       # Adagrad
            seen[name] = seen.get(name, 1e-4) + gradient ** 2
            value -= RATE * gradient / np.sqrt(seen[name])

        for _ in range(EPOCHS if len(words) else 0):
            order = draw.permutation(len(words))
            for first in range(0, len(order), BATCH):
                some = order[first:first + BATCH]
                ids, starts = joined([words[i] for i in some])
                vectors = self.embedding[ids].sum(1)
                pooled, full = self._responses(vectors, starts)
                score = 1 / (1 + np.exp(-(pooled @ self.weights + self.bias)))
                error = ((score - toxic[some]) / len(some)).astype(np.float32)
                back = error[:, None] * self.weights * (pooled > 0)
                for n, w in enumerate(WIDTHS):
                    own = back[:, n * FILTERS:(n + 1) * FILTERS]
                    best = np.stack([full[n][a:b].argmax(0) + a for a, b in zip(starts, [*starts[1:], len(ids)])])
                    gradient = np.zeros_like(self.filters[w])
                    for k in range(w):
                        at = np.minimum(best + k, len(ids) - 1)
                        gradient[k] = np.einsum("bf,bfd->df", own, vectors[at])
                        moved = RATE * own[:, :, None] * self.filters[w][k].T
                        np.subtract.at(self.embedding, ids[at], moved[:, :, None, :])
                    step(f"filter{w}", self.filters[w], gradient)
                self.embedding[-1] = 0
                step("weights", self.weights, pooled.T @ error)
                self.bias -= np.float32(RATE) * error.sum()

    def _raw(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._responses(self.embedding[ids[:, 0]] + self.embedding[ids[:, 1]], starts)[0] @ self.weights + self.bias

    def _languages(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.by_language[ids[:, 0]], starts).argmax(1)

    def _calibrate(self, words: list[np.ndarray], toxic: np.ndarray, held: np.ndarray, languages: list[str | None]) -> None:
        names = sorted({x for x in languages if x}) or ["und"]
        counts = np.zeros((2 * BUCKETS + 1, len(names)))
        for w, language in zip(words, languages):
            if language:
                np.add.at(counts[:, names.index(language)], w[:, 0], 1)
        counts += 1000 * (counts.sum(1, keepdims=True) + 1) / (counts.sum() + len(counts))
        self.by_language = np.log(counts / counts.sum(0)).astype(np.float32)
        self.by_language[-1] = 0
        self.cuts = np.zeros(len(names), np.float32)
        if not held.any():
            return
        texts = [joined([w]) for w, out in zip(words, held) if out]
        scores = np.array([self._raw(*x)[0] for x in texts])
        told, toxic = np.array([self._languages(*x)[0] for x in texts]), toxic[held] == 1

        def cut(of: np.ndarray, otherwise: float) -> float:
            """The middle of the cuts with the fewest errors."""
            if min(toxic[of].sum(), (~toxic[of]).sum()) < 10:
                return otherwise
            order = np.argsort(scores[of])
            ranked, marks = scores[of][order], toxic[of][order]
            wrong = np.cumsum(marks)[:-1] + (~marks).sum() - np.cumsum(~marks)[:-1]
            best = np.flatnonzero(wrong == wrong.min())
            return float((ranked[best[0]] + ranked[best[-1] + 1]) / 2)

        everyone = cut(np.ones(len(scores), bool), 0.0)
        self.cuts[:] = [cut(told == k, everyone) for k in range(len(names))]

    def score(self, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Calibrated scores of joined texts."""
        raw = self._raw(ids, starts) - self.cuts[self._languages(ids, starts)]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30).astype(float)))


def joined(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts in one array, each followed by as many empty words as the widest filter, and where each starts."""
    gap = np.full((max(WIDTHS), 2), -1, np.int64)
    lengths = np.array([len(w) + len(gap) for w in words])
    return np.concatenate([x for w in words for x in (w, gap)]), np.cumsum(lengths) - lengths


def hashed(texts: pa.Array) -> list[np.ndarray]:
    """The word and stem ids of each text."""
    words, rows = word_hashes(texts, letters_only=True)
    stems, _ = word_hashes(texts, letters_only=True, stem=STEM_BYTES)
    ids = np.stack([words % BUCKETS, stems % BUCKETS + BUCKETS], 1).astype(np.int64)
    return np.split(ids, np.searchsorted(rows, np.arange(1, len(texts))))


def trained(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """A classifier from ``text, toxic, lang`` rows, of which it collects at most ``rows``, chosen by hash."""
    labelled = labelled.where("toxic in (0, 1)")
    share = min(1.0, 0.95 * rows / max(1, labelled.count()))
    some = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select(
        F.coalesce("text", F.lit("")).alias("text"), "toxic", "lang").limit(rows)
    words, toxic, languages = [], [], []
    for row in some.toLocalIterator():
        words += hashed(pa.array([row["text"]]))
        toxic.append(row["toxic"])
        languages.append(row["lang"])
    return Classifier(words, np.array(toxic, np.int64), languages)


def scored(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id, score, predicted`` for every row; the score of a null or empty text is that of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_chunks(batch.column(1)):
                found = shared.value.score(*joined(hashed(batch.column(1).slice(first, end - first))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double, predicted int")


def held_out(doc_id: str):
    """One document in five, by the checksum of its id, is never trained on; nor is one without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents of a table folder, by a classifier trained on its labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id")).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")).withColumnRenamed("doc_id", "_labelled")
    labelled = docs.select("doc_id", "text", "lang").join(small_side(saved(labels), 2_000_000), F.col("doc_id") == F.col("_labelled"))
    return scored(docs, trained(labelled)).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
