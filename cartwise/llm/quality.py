"""Quality classifier: random-indexing word vectors, pooled, under a small network.

Every word gets a fixed sparse random index vector. Its word vector is the sum
of the index vectors of its neighbours over the whole corpus, so words used
alike get similar vectors. Words share ``BUCKETS`` rows by hash, which keeps the
table's size the same for any corpus. A document is the mean of its words'
vectors. A two-layer network turns that into a probability, calibrated by a
temperature fitted on rows it did not learn from.

Null and empty texts are scored as a document without words. Rows with a null
label or an unknown doc_id teach nothing. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.words import WORDS, hashed_blocks

BUCKETS = 1 << 14
WIDTH = 32
NEIGHBOURS = 2
TRAINING_ROWS = 20_000  # labelled documents the network learns from, at most

#: Runs of capitals, other letters, digits and symbols are words of their own.
TOKENS = np.where(WORDS > 0, 4, 0).astype(np.uint8)
TOKENS[48:58] = 3
TOKENS[65:91] = 2
TOKENS[97:123] = 1
TOKENS[128:] = 1


def _index_cells(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The two non-zero places of each word's index vector, with their signs."""
    return [(((words >> np.uint64(s)) & np.uint64(WIDTH - 1)).astype(np.int64),
             1.0 - 2.0 * ((words >> np.uint64(s + 8)) & np.uint64(1)).astype(np.float64)) for s in (0, 16)]


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(50)).astype(np.int64)


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS * WIDTH)
    for batch in batches:
        for _, words, docs in hashed_blocks(batch.column(0), TOKENS):
            cells, rows = _index_cells(words), _buckets(words) * WIDTH
            doc = np.repeat(np.arange(len(docs) - 1), np.diff(docs))
            for gap in range(1, NEIGHBOURS + 1):
                same = np.flatnonzero(doc[gap:] == doc[:-gap])
                for place, sign in cells:
                    for word, other in ((same, same + gap), (same + gap, same)):
                        total += np.bincount(rows[word] + place[other], sign[other], len(total))
    used = total.reshape(BUCKETS, WIDTH)
    rows = np.flatnonzero(used.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), *[pa.array(used[rows, k]) for k in range(WIDTH)]],
                                     names=["bucket", *[f"v{k}" for k in range(WIDTH)]])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors, one row per bucket, learnt from every text.

    A task sends one row per bucket at most, and the result has a fixed size.
    """
    columns = [f"v{k}" for k in range(WIDTH)]
    parts = docs.select("text").mapInArrow(_neighbour_sums, "bucket int, " + ", ".join(f"{c} double" for c in columns))
    summed = parts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).collect()
    vectors = np.zeros((BUCKETS, WIDTH), np.float32)
    for row in summed:
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, with its length on a log scale."""
    out = np.zeros((len(texts), WIDTH + 1), np.float32)
    for first, words, docs in hashed_blocks(texts, TOKENS, limit=500_000):
        counts, rows = np.diff(docs), _buckets(words)
        full = np.flatnonzero(counts)
        sums = np.zeros((len(counts), WIDTH), np.float32)
        for at in range(0, len(rows), 1 << 18):  # a long document adds up over several parts
            part = rows[at : at + (1 << 18)]
            inside = full[(docs[full + 1] > at) & (docs[full] < at + len(part))]
            sums[inside] += np.add.reduceat(vectors[part], np.maximum(docs[inside] - at, 0), axis=0)
        out[first : first + len(counts), :WIDTH] = sums / np.maximum(counts, 1)[:, None]
        out[first : first + len(counts), WIDTH] = np.log1p(counts) / 10
    return out


class Network:
    """One hidden layer and a calibrated logistic output, fitted by Adam."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = (x - self.mean) / self.scale
        order = rng.permutation(len(z))
        held, learn = order[: len(z) // 6], order[len(z) // 6 :]
        self.weights = [rng.normal(0, z.shape[1] ** -0.5, (z.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for epoch in range(epochs):
            rng.shuffle(learn)
            for at in range(0, len(learn), 256):
                rows, step = learn[at : at + 256], step + 1
                h = np.tanh(z[rows] @ self.weights[0] + self.weights[1])
                error = (_sigmoid(h @ self.weights[2] + self.weights[3]) - y[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - h * h)
                slopes = [z[rows].T @ back + 1e-4 * self.weights[0], back.sum(axis=0), h.T @ error, error.sum(keepdims=True)]
                rate = 0.01 * (1 - epoch / epochs)
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if len(held):
            logits = self._logits(x[held])

            def loss(t: float) -> float:
                p = np.clip(_sigmoid(logits / t), 1e-9, 1 - 1e-9)
                return -np.mean(y[held] * np.log(p) + (1 - y[held]) * np.log(1 - p))

            self.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))

    def _logits(self, x: np.ndarray) -> np.ndarray:
        h = np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return h @ self.weights[2] + self.weights[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(x) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Callable[[str], Column]:
    """Learn word vectors from all docs and the network from labels (doc_id, quality).

    At most ``rows`` labelled documents are used, chosen by a hash of doc_id.
    Returns a function that turns a text column's name into its score column.
    """
    vectors = word_vectors(docs)
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    features = F.arrow_udf(lambda texts: pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32())), "array<float>")
    known = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most `rows` pairs of numbers
             .select(features("text").alias("x"), "label").toPandas())
    if known.empty and docs.isEmpty():
        return lambda text: F.lit(0.5)  # there is nothing to learn from, nor to score
    if known["label"].nunique() < 2:
        raise ValueError("the labelled documents need both good and bad ones")
    network = Network(np.stack(known["x"]), known["label"].to_numpy(float))
    return F.arrow_udf(lambda texts: pa.array(network.probability(pooled(texts, vectors)).astype(float), pa.float64()), "double")
