"""Text quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a fixed sparse vector of a few +1 and -1. A
word's meaning vector is the sum of the fixed vectors of its neighbours over the
whole corpus, so words used alike get alike vectors. Words fall into a fixed
number of buckets by hash: the table of vectors has the same size for any
corpus, each task sums its own, and the sums are added up by bucket.

A document is the mean of its words' vectors, and of the products of each with
the next, which tells whether neighbours vary. A two-layer network, fitted on a
bounded sample of labelled documents, scores it; a temperature fitted on labelled
documents kept apart turns the network's output into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import MARKS, column, raw, slices, tokens

BUCKETS = 1 << 14
WIDTH = 32
_ONES = 4
_REACH = 2


def _fixed_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the non-zero parts of every bucket's own vector."""
    rng = np.random.default_rng(11)
    return rng.integers(0, WIDTH, (BUCKETS, _ONES)), rng.choice([-1, 1], (BUCKETS, _ONES))


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every token: runs of letters and digits, or of other signs, with
    their case."""
    hashes, rows = tokens(*raw(texts), MARKS)
    return (hashes >> np.uint64(50)).astype(np.int64), rows


def context_sums(texts: pa.Array, places: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sum of the neighbours' own vectors for every bucket: ``(BUCKETS, WIDTH)``."""
    words, rows = _buckets(texts)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    total = np.zeros(BUCKETS * WIDTH)
    for away in range(1, _REACH + 1):
        near = row[away:] == row[:-away]
        left, right = words[:-away][near], words[away:][near]
        for word, other in ((left, right), (right, left)):
            for part in range(_ONES):
                total += np.bincount(word * WIDTH + places[other, part], signs[other, part], BUCKETS * WIDTH)
    return total.reshape(BUCKETS, WIDTH).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str) -> np.ndarray:
    """Meaning vector of every bucket, gathered from all documents."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _fixed_vectors()
        total = np.zeros((BUCKETS, WIDTH), np.int64)
        for batch in slices(batches, "text"):
            total += context_sums(column(batch, "text"), places, signs)
        used = np.flatnonzero(total.any(1))
        columns = [pa.array(used), *(pa.array(total[used, i]) for i in range(WIDTH))]
        yield pa.RecordBatch.from_arrays(columns, names)

    names = ["bucket", *(f"v{i}" for i in range(WIDTH))]
    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(summed, ", ".join(f"{n} bigint" for n in names))
    sums = parts.groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names[1:]))
    table = np.zeros((BUCKETS, WIDTH))
    for row in sums.collect():  # at most BUCKETS rows
        table[row[0]] = row[1:]
    table /= np.maximum(1e-9, np.linalg.norm(table, axis=1, keepdims=True))
    table[table.any(1)] -= table[table.any(1)].mean(0) if table.any() else 0
    return table.astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row of ``2 * WIDTH`` numbers per text; zeros for a text without words."""
    words, rows = _buckets(texts)
    out = np.zeros((len(rows) - 1, 2 * WIDTH))
    piece = 1 << 16
    for i, (a, b) in enumerate(zip(rows.tolist(), rows[1:].tolist(), strict=False)):
        for at in range(a, b, piece):
            own = vectors[words[at : min(b, at + piece)]]
            out[i, :WIDTH] += own.sum(0)
            following = vectors[words[at + 1 : min(b, at + piece + 1)]]
            out[i, WIDTH:] += np.einsum("ij,ij->j", own[: len(following)], following)
        if b > a:
            out[i] /= b - a
    return out


@dataclass
class Network:
    """Two layers; probabilities are the logistic of the output over ``temperature``."""

    shift: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def hidden(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(_with_one((x - self.shift) / self.scale) @ self.first)

    def score(self, x: np.ndarray) -> np.ndarray:
        return _logistic(_with_one(self.hidden(x)) @ self.second / self.temperature)


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.concatenate((x, np.ones((len(x), 1))), axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 32, rounds: int = 600, decay: float = 1e-3) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(5)
    kept = np.arange(len(x)) % 5 == 4
    train, truth = x[~kept], y[~kept]
    net = Network(
        train.mean(0), train.std(0) + 1e-6, rng.normal(0, 0.1, (x.shape[1] + 1, hidden)), rng.normal(0, 0.1, hidden + 1)
    )
    weights = [net.first, net.second]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    inputs = _with_one((train - net.shift) / net.scale)
    for step in range(1, rounds + 1):
        layer = np.tanh(inputs @ net.first)
        error = (_logistic(_with_one(layer) @ net.second) - truth) / len(truth)
        back = np.outer(error, net.second[:-1]) * (1 - layer**2)
        for w, slope, (m, v) in zip(weights, (inputs.T @ back, _with_one(layer).T @ error), moments, strict=True):
            slope = slope + decay * w / len(w)
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if kept.any():
        output, wanted = _with_one(net.hidden(x[kept])) @ net.second, y[kept]
        losses = {t: np.logaddexp(0, np.where(wanted > 0, -output, output) / t).mean() for t in np.geomspace(0.25, 16, 49)}
        net.temperature = float(min(losses, key=losses.get))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None

    def score(self, texts: pa.Array) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return self.network.score(pooled(texts, self.vectors))


def train_quality(docs: DataFrame, labelled: DataFrame, text_col: str, label_col: str, order: Column, rows: int = 20_000) -> QualityModel:
    """Word vectors from all of ``docs``; the network from at most ``rows`` rows of
    ``labelled``, the first by ``order`` (a number that tells rows apart; rows equal
    to the last one taken are taken too). Rows with a null label are left out.
    Without labelled rows every score is 0.5."""
    vectors = word_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    usable = labelled.filter(F.col(label_col).isNotNull()).select(
        F.coalesce(order, F.lit(0)).alias("at"), F.col(label_col).cast("double").alias("label"), F.col(text_col).alias("text")
    )
    last = usable.select("at").orderBy("at").limit(rows).agg(F.max("at")).first()[0]
    sample = usable.filter(F.col("at") <= F.lit(last))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = pooled(column(batch, "text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.tolist())], ["at", "label", "x"])

    found = sample.mapInArrow(pool, "at bigint, label double, x array<double>").collect()
    found.sort(key=lambda r: (r["at"], r["x"]))
    if len(found) < 5:
        return QualityModel(vectors, None)
    return QualityModel(vectors, fit(np.array([r["x"] for r in found]), np.array([float(r["label"] > 0) for r in found])))


def score_quality(docs: DataFrame, text: Column, model: QualityModel, out_col: str = "score") -> DataFrame:
    """``docs`` with the probability that a text is good in ``out_col`` (replaced if
    it exists). Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            batch = pa.RecordBatch.from_arrays([array], ["text"])
            parts = [shared.value.score(column(part, "text")) for part in slices(iter([batch]), "text")]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(out_col, scored(text))
