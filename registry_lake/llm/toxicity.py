"""Score texts for toxicity with a sparse logistic regression.

Features are hashed words, word pairs and pairs that skip one word. FTRL-proximal
training gives every weight its own learning rate and sets most weights to
exactly zero, so the model is a short list that every task can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.tables import ship_package
from registry_lake.llm.text_arrays import NON_WORD, Words, hash_words, mix, text_slices

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 15_000


class Model(NamedTuple):
    """Intercept and the non-zero weights by feature number."""

    intercept: float
    features: np.ndarray
    weights: np.ndarray


def _grams(words: Words) -> list[tuple[np.ndarray, int]]:
    """Feature numbers by position of their first word, with the distance to their last word."""
    h = words.hashes
    keep = np.uint64((1 << FEATURE_BITS) - 1)
    out = [((h & keep).astype(np.int64), 0)]
    for gap in (1, 2):
        pair = mix(h[:-gap] * np.uint64(3) + h[gap:] + np.uint64(gap)) if len(h) > gap else h[:0]
        out.append(((pair & keep).astype(np.int64), gap))
    return out


def text_features(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct feature numbers of every text."""
    words = hash_words(texts, NON_WORD, lower=True)
    grams = _grams(words)
    return [
        np.unique(np.concatenate([ids[a: max(a, b - gap)] for ids, gap in grams]))
        for a, b in zip(words.first[:-1], words.first[1:])
    ]


def train_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 3.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0, epochs: int = 5
) -> Model:
    """Online logistic regression over binary features, rows in the given order."""
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)
    penalty = np.full(bias + 1, l1)
    penalty[bias] = 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        zs, p = z[at], penalty[at]
        return np.where(np.abs(zs) <= p, 0.0, -(zs - np.sign(zs) * p) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for row, label in zip(rows, labels):
            at = np.append(row, np.int32(bias))
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = n[at]
            n[at] = before + gradient * gradient
            z[at] += gradient - (np.sqrt(n[at]) - np.sqrt(before)) / alpha * w
    used = np.flatnonzero(n[:bias])
    found = weights(used)
    return Model(float(weights(np.array([bias]))[0]), used[found != 0], found[found != 0])


def score_texts(texts: list[bytes], table: np.ndarray, intercept: float) -> np.ndarray:
    """Probability of every text; ``table`` holds all weights by feature number."""
    words = hash_words(texts, NON_WORD, lower=True)
    docs, ids = [], []
    for numbers, gap in _grams(words):
        at = np.flatnonzero(table[numbers])
        doc = np.searchsorted(words.first, at, side="right") - 1
        inside = at + gap < words.first[doc + 1]
        docs.append(doc[inside])
        ids.append(numbers[at[inside]])
    found = np.unique((np.concatenate(docs) << FEATURE_BITS) + np.concatenate(ids))
    total = np.bincount(found >> FEATURE_BITS, weights=table[found & ((1 << FEATURE_BITS) - 1)], minlength=len(texts))
    return 1 / (1 + np.exp(-(total + intercept)))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = MAX_TRAINING_ROWS
) -> Model:
    """Train on the texts of labelled ids.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of the id.
    Null labels and ids are left out; of contradicting labels the larger counts.
    Without any labelled text every score is 0.5.
    """
    ship_package(docs.sparkSession)
    labels = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    labels = labels.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("int").alias("_label"))
    known = labels.count()
    if known > max_rows:
        labels = labels.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int((1 << 30) * max_rows / known))
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(labels), "_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "_text"):
            ids = [f.astype(np.int32) for f in text_features(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("_order"), batch.column("_label"), pa.array(ids, pa.list_(pa.int32()))], names=["o", "label", "ids"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, known, rows = [], [], []
        for batch in batches:
            ids = batch.column("ids")
            rows += np.split(ids.flatten().to_numpy().copy(), np.cumsum(pa.compute.list_value_length(ids).to_numpy())[:-1]) if len(ids) else []
            order.append(batch.column("o").to_numpy())
            known.append(batch.column("label").to_numpy())
        if rows:
            by_hash = np.argsort(np.concatenate(order), kind="stable")
            model = train_ftrl([rows[i] for i in by_hash], np.concatenate(known)[by_hash])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(model.features, -1)), pa.array(np.append(model.weights, model.intercept))], names=["feature", "weight"]
            )

    described = chosen.select(F.xxhash64("_id", "_text").alias("_order"), "_label", "_text").mapInArrow(describe, "o long, label int, ids array<int>")
    found = described.repartition(1).mapInArrow(train, "feature long, weight double").toPandas()
    own = found["feature"] >= 0
    intercept = float(found.loc[~own, "weight"].sum())
    return Model(intercept, found.loc[own, "feature"].to_numpy(dtype=np.int64), found.loc[own, "weight"].to_numpy(dtype=float))


def score_toxicity(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a row's whole text is toxic.

    Null and empty texts get the score of a text without features. A column of
    ``df`` named ``score`` is replaced.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(1 << FEATURE_BITS)
        table[model.features] = model.weights
        for texts in parts:
            batch = pa.RecordBatch.from_arrays([texts], names=["t"])
            scores = [score_texts(own, table, model.intercept) for _, own in text_slices(iter([batch]), "t")]
            yield pa.array(np.concatenate(scores) if scores else [], pa.float64())

    return df.withColumn("score", score(F.col(text_col)))
