"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every word has a fixed, sparse random vector; its trained vector is the sum of those of its neighbours in the
sample. A document is the mean of its words' vectors. The words include marks for how a word is written and for
passages that occur again, which tell prose from noise. A two-layer network scores the mean, and a temperature
fitted on rows that it has not seen turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from stationflow.session import checkpoint_root

BUCKETS, SIZE, WINDOW = 1 << 13, 64, 2
#: Buckets of the marks, below those of the words.
EMPTY, AGAIN, TWICE, MARKS = 0, 1, 2, 16
SYMBOL, LETTER = re.compile(r"[^\w\s.,;:!?'\"()\-]"), re.compile(r"[^\W\d_]")


class Vocabulary(dict):
    """Word to its bucket and its mark in one number; looked up once per distinct word, within a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 16:
            self.clear()
        letters = bool(LETTER.search(word))
        mark = 3 + (4 if SYMBOL.search(word) else 0) + (2 if letters and len(word) > 1 and word.isupper() else 0) + (not letters)
        bucket = MARKS + xxhash.xxh64_intdigest(word.lower()) % (BUCKETS - MARKS)
        self[word] = value = bucket * MARKS + mark
        return value


def buckets_of(text: str | None, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's words, in order, and those of its marks."""
    words = (text or "").split()
    if not words:
        return np.array([EMPTY]), np.array([EMPTY])
    both = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
    buckets = both // MARKS
    twice = buckets[1:] == buckets[:-1]
    windows = (buckets[:-2] * BUCKETS + buckets[1:-1]) * BUCKETS + buckets[2:]
    again = len(windows) - len(np.unique(windows))
    return buckets, np.concatenate([both % MARKS, np.full(again, AGAIN), np.full(int(twice.sum()), TWICE)])


def random_vectors(seed: int) -> np.ndarray:
    """The sparse vectors of +1 and -1 that words start from."""
    draw = np.random.default_rng(seed)
    return (draw.random((BUCKETS, SIZE)) < 1 / 8) * draw.choice(np.array([-1, 1], np.float32), (BUCKETS, SIZE))


def neighbour_sums(texts: Iterator[pd.Series], seed: int) -> np.ndarray:
    start, sums, vocabulary = random_vectors(seed), np.zeros((BUCKETS, SIZE), np.float32), Vocabulary()
    for batch in texts:
        for text in batch:
            buckets, _ = buckets_of(text, vocabulary)
            for step in range(1, WINDOW + 1):
                np.add.at(sums, buckets[step:], start[buckets[:-step]])
                np.add.at(sums, buckets[:-step], start[buckets[step:]])
    return sums


def pooled(text: str | None, vectors: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The mean vector of the words, and beside it the marks per word."""
    buckets, marks = buckets_of(text, vocabulary)
    means = np.zeros(SIZE, np.float64)
    for k in range(0, len(buckets), 1 << 14):
        means += vectors[buckets[k : k + (1 << 14)]].sum(axis=0, dtype=np.float64)
    return np.concatenate([means, np.bincount(marks, minlength=MARKS)]) / len(buckets)


@dataclass
class Network:
    """Two layers and a temperature; ``fit`` trains all of them."""

    hidden: int = 32
    steps: int = 500
    rate: float = 0.02
    decay: float = 1e-4
    seed: int = 7

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((x - self.mean) / self.spread @ a + b) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray) -> Network:
        draw = np.random.default_rng(self.seed)
        apart = draw.random(len(x)) < 0.2  # for the temperature
        if apart.all() or not apart.any():
            apart = np.zeros(len(x), bool)
        rows, marks = x[~apart], y[~apart]
        self.mean, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        shapes = [(x.shape[1], self.hidden), (self.hidden,), (self.hidden,), ()]
        self.weights = [draw.normal(0, 1 / np.sqrt(max(s[0], 1)), s) if s else np.zeros(()) for s in shapes]
        moments = [(np.zeros(s), np.zeros(s)) for s in shapes]
        z = (rows - self.mean) / self.spread
        for step in range(1, self.steps + 1):
            a, b, c, d = self.weights
            inner = np.tanh(z @ a + b)
            wrong = (1 / (1 + np.exp(-np.clip(inner @ c + d, -30, 30))) - marks) / len(marks)
            back = np.outer(wrong, c) * (1 - inner**2)
            slopes = [z.T @ back + self.decay * a, back.sum(axis=0), inner.T @ wrong + self.decay * c, wrong.sum()]
            for i, slope in enumerate(slopes):
                first, second = moments[i] = (0.9 * moments[i][0] + 0.1 * slope, 0.999 * moments[i][1] + 0.001 * slope**2)
                change = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.weights[i] = self.weights[i] - self.rate * change
        self.temperature = 1.0
        if apart.any():
            logits = self.logits(x[apart])

            def loss(t: float) -> float:
                return float(np.mean(np.logaddexp(0, logits / t) - y[apart] * logits / t))

            self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)
        return self


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """The probability that a text is good; defined for null and empty texts too."""
        vectors, network = self.vectors, self.network

        @F.pandas_udf(DoubleType())
        def scores(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vocabulary = Vocabulary()
            for batch in texts:
                x = np.array([pooled(t, vectors, vocabulary) for t in batch]).reshape(len(batch), SIZE + MARKS)
                yield pd.Series(network.scores(x))

        return scores(text)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    rows: int = 4096,
    seed: int = 42,
) -> QualityModel:
    """A model of ``label`` (0 or 1) from at most ``rows`` labelled documents, those with the smallest hashed keys.

    Word vectors and pooled documents are made by Spark tasks; the driver gets one small vector per document and one
    matrix per task. Null keys and labels are left out. Without any labelled document every score is 0.5.
    """
    checkpoint_root(documents.sparkSession)
    marked = labels.dropna(subset=[key, label]).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
    chosen = F.broadcast(marked.orderBy(F.xxhash64("_key"), "_key").limit(rows))  # at most so many rows
    joined = documents.join(chosen, F.col(key) == F.col("_key"))
    sample = joined.select(F.col(text).alias("_text"), "_key", "_label").repartition(8, "_key").checkpoint()

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"sums": [neighbour_sums((b["_text"] for b in batches), seed).tobytes()]})

    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    for row in sample.select("_text").mapInPandas(summed, "sums binary").toLocalIterator():
        vectors += np.frombuffer(row["sums"], np.float32).reshape(BUCKETS, SIZE)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6

    @F.pandas_udf(ArrayType(DoubleType()))
    def pool(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary()
        for batch in texts:
            yield pd.Series([pooled(t, vectors, vocabulary) for t in batch])

    points = sample.select("_key", "_label", pool("_text").alias("x")).toPandas().sort_values("_key")
    network = Network()
    if points.empty:
        points = pd.DataFrame({"x": [np.zeros(SIZE + MARKS)] * 2, "_label": [0, 1]})
    x, y = np.stack(points["x"].to_list()), points["_label"].to_numpy(np.float64)
    return QualityModel(vectors, network.fit(x, y))
