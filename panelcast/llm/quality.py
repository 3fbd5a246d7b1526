"""Text quality: random-indexing word vectors, pooled per document, and a small calibrated network.

Every word has a sparse random index vector; the vector of a word is the sum of
the index vectors of its neighbours over the whole corpus.  These sums are
whole numbers, so they don't depend on the order in which tasks finish.  Words
share a fixed number of hashed entries, which bounds the table that tasks and
driver hold.  The network sees a pool of the document's word vectors and nothing
else.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.labelled import labelled_sample
from panelcast.llm.words import LETTERS_AND_MARKS, hash_words, slices

ENTRIES = 1 << 14
SIZE = 32
NONZERO = 4
POOLED = 2 * SIZE + 3
HIDDEN = 32
# Labelled documents used to fit the network.
MOST_LABELLED = 20_000
THRESHOLD = 0.7


def _entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts, LETTERS_AND_MARKS, lower=False)
    return (words.hashes % np.uint64(ENTRIES)).astype(np.int64), words.first


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero components of every entry's index vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, SIZE, (NONZERO, ENTRIES)), rng.choice([-1, 1], (NONZERO, ENTRIES))


def _neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, signs = _index_vectors()
    total = np.zeros(ENTRIES * SIZE)
    for batch in batches:
        for part in slices(batch, "text"):
            entry, first = _entries(part.column("text"))
            joined = np.ones(max(0, len(entry) - 1), dtype=bool)
            inner = first[1:-1]
            joined[inner[(inner > 0) & (inner < len(entry))] - 1] = False
            left, right = entry[:-1][joined], entry[1:][joined]
            for place, sign in zip(places, signs):
                for word, near in ((left, right), (right, left)):
                    total += np.bincount(word * SIZE + place[near], sign[near], ENTRIES * SIZE)
    sums = total.reshape(ENTRIES, SIZE).astype(np.int64)
    used = np.flatnonzero(np.abs(sums).sum(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(c) for c in sums[used].T],
                                     ["entry"] + [f"v{i}" for i in range(SIZE)])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit vectors of all hashed word entries, from every document's ``text``."""
    columns = [f"v{i}" for i in range(SIZE)]
    parts = texts.select("text").mapInArrow(_neighbour_sums, ", ".join(["entry bigint"] + [f"{c} bigint" for c in columns]))
    sums = parts.groupBy("entry").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    vectors = np.zeros((ENTRIES, SIZE))
    vectors[sums["entry"].to_numpy(np.int64)] = sums[columns].to_numpy(float)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each document's word vectors; zeros without words.

    The pool holds their mean and standard deviation, the length of the mean,
    how alike neighbouring words are, and the logarithm of their number.
    """
    entry, first = _entries(texts)
    out = np.zeros((len(first) - 1, POOLED))
    for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        sums = squares = alike = 0.0
        for at in range(a, b, 1 << 16):
            part = vectors[entry[at:min(b, at + (1 << 16))]]
            sums = sums + part.sum(axis=0, dtype=np.float64)
            squares = squares + np.einsum("ij,ij->j", part, part, dtype=np.float64)
            alike += np.einsum("ij,ij->", part[1:], part[:-1], dtype=np.float64)
        if b > a:
            mean = sums / (b - a)
            out[i] = np.r_[mean, np.sqrt(np.maximum(squares / (b - a) - mean**2, 0)),
                           np.linalg.norm(mean), alike / (b - a), np.log(b - a)]
    return out


@dataclass
class Network:
    """Two layers over scaled inputs; the temperature divides the logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2[0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x) / self.temperature, -40, 40)))


def fit_network(x: np.ndarray, y: np.ndarray, held_back: np.ndarray, epochs: int = 60) -> Network:
    """Fit by Adam on the rows not ``held_back``, then set the temperature on those that are.

    Without rows of both labels the network gives the labels' mean, or 0.5.
    """
    rng = np.random.default_rng(3)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    own, target = x[~held_back], y[~held_back].astype(float)
    share = (y.sum() + 1) / (len(y) + 2)
    layers[3][0] = np.log(share / (1 - share))
    if len(np.unique(target)) < 2:
        return Network(np.zeros(x.shape[1]), np.ones(x.shape[1]), layers)
    net = Network(own.mean(axis=0), own.std(axis=0) + 1e-6, layers)
    own = (own - net.centre) / net.scale
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(own)), max(1, len(own) // 128)):
            w1, b1, w2, b2 = layers
            hidden = np.tanh(own[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2[0], -40, 40))) - target[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - hidden**2)
            step += 1
            for w, m, v, g in zip(layers, first, second, (own[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True))):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if held_back.any():
        logit, truth = net.logit(x[held_back]), y[held_back]
        choices = np.geomspace(0.25, 16, 61)
        loss = [np.logaddexp(0, np.where(truth == 1, -1, 1) * logit / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> Callable:
    """Learn word vectors from all ``docs`` and the network from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns the scorer for ``with_score``.  At most about ``most_labelled``
    documents serve as examples; a fifth of them sets the temperature.
    """
    vectors = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(_pooled(part.column("text"), vectors)), pa.list_(pa.float64())),
                     part.column("label"), part.column("draw")], ["x", "label", "draw"])

    examples = (labelled_sample(docs, labels, "quality", most_labelled)
                .mapInArrow(pool, "x array<double>, label int, draw bigint").toPandas()
                .sort_values("draw", kind="stable"))
    x = np.stack(examples["x"]) if len(examples) else np.zeros((0, POOLED))
    net = fit_network(x, examples["label"].to_numpy(), examples["draw"].to_numpy() % 5 == 0)
    return lambda texts: net.probability(_pooled(texts, vectors))


def with_score(docs: DataFrame, scorer: Callable, text_column: str = "text", name: str = "score") -> DataFrame:
    """Add a score of each whole text, from 0 to 1; it replaces an input column of that name.

    Null and empty texts get the score of a text without words.  All rows and
    other columns are kept as they are.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(scorer(part.column("text")))],
                                                 [*part.schema.names[1:], "score"])

    others = [F.col(f"`{c}`") for c in docs.columns if c.lower() != name.lower()]
    packed = docs.select(F.col(f"`{text_column}`").alias("text"), F.struct(*others).alias("doc"))
    schema = packed.select("doc").schema.add("score", "double")
    return packed.mapInArrow(score, schema).select("doc.*", F.col("score").alias(name))
