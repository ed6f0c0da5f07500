"""Score documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it. A
document's score is the sum of these conditional log-probabilities. Words have
codes by frequency over the whole corpus; a code is two digits, so a prediction
is two short softmax layers instead of one over the vocabulary. In every
document each sixteenth word is a training target. Tasks train on their own
partitions from the same weights, which are then averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.tables import ship_package
from registry_lake.llm.text_arrays import NON_WORD, hash_words, text_slices

DIGIT = 64
RARE = 256  # codes shared by all words outside the vocabulary
CONTEXT = (-2, -1, 1, 2)
WIDTH, HIDDEN = 12, 32
MASK_EVERY = 16
TRAIN_BATCH, SCORE_BATCH = 128, 4096


class Vocabulary:
    """Codes of word hashes: 0 for no word, then frequent words, then shared codes for the rest."""

    def __init__(self, frequent: np.ndarray):
        order = np.argsort(frequent)
        self._sorted, self._codes = frequent[order], (order + 1).astype(np.int32)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        rare = (hashes % np.uint64(RARE)).astype(np.int32) + np.int32(DIGIT * DIGIT - RARE)
        if not len(self._sorted):
            return rare
        at = np.minimum(np.searchsorted(self._sorted, hashes), len(self._sorted) - 1)
        return np.where(self._sorted[at] == hashes, self._codes[at], rare)


class Network:
    """Word vectors of the context, one hidden layer, and a softmax for each digit of the word's code."""

    SHAPES = {
        "words": (DIGIT * DIGIT, WIDTH), "inner": (len(CONTEXT) * WIDTH, HIDDEN), "inner_bias": (HIDDEN,),
        "high": (HIDDEN, DIGIT), "high_bias": (DIGIT,), "hint": (DIGIT, HIDDEN), "low": (HIDDEN, DIGIT), "low_bias": (DIGIT * DIGIT,),
    }

    def __init__(self, weights: np.ndarray | None = None):
        sizes = [int(np.prod(s)) for s in self.SHAPES.values()]
        if weights is None:
            rng = np.random.default_rng(3)
            weights = np.concatenate([np.zeros(n) if "bias" in k else rng.normal(0, 0.1, n) for k, n in zip(self.SHAPES, sizes)])
        self.flat = weights.astype(np.float32)
        self.parts = {k: v.reshape(s) for (k, s), v in zip(self.SHAPES.items(), np.split(self.flat, np.cumsum(sizes)[:-1]))}

    def forward(self, context: np.ndarray, target: np.ndarray) -> tuple:
        p = self.parts
        x = p["words"][context].reshape(len(context), -1)
        hidden = np.maximum(x @ p["inner"] + p["inner_bias"], 0)
        high, low = target // DIGIT, target % DIGIT
        guided = np.maximum(hidden + p["hint"][high], 0)
        first = _log_softmax(hidden @ p["high"] + p["high_bias"])
        second = _log_softmax(guided @ p["low"] + p["low_bias"].reshape(DIGIT, DIGIT)[high])
        return x, hidden, guided, high, low, first, second

    def log_likelihood(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        *_, high, low, first, second = self.forward(context, target)
        row = np.arange(len(target))
        return first[row, high] + second[row, low]

    def step(self, context: np.ndarray, target: np.ndarray, squares: np.ndarray, rate: float = 0.05) -> None:
        """One AdaGrad step up the log-likelihood of a batch."""
        p, row, n = self.parts, np.arange(len(target)), len(target)
        x, hidden, guided, high, low, first, second = self.forward(context, target)
        first, second = -np.exp(first) / n, -np.exp(second) / n
        first[row, high] += 1 / n
        second[row, low] += 1 / n
        to_guided = (second @ p["low"].T) * (guided > 0)
        to_hidden = (first @ p["high"].T + to_guided) * (hidden > 0)
        to_words = (to_hidden @ p["inner"].T).reshape(-1, WIDTH)
        gradient = Network(np.zeros_like(self.flat))
        g = gradient.parts
        np.add.at(g["words"], context.ravel(), to_words)
        np.add.at(g["hint"], high, to_guided)
        np.add.at(g["low_bias"].reshape(DIGIT, DIGIT), high, second)
        g["inner"][:], g["inner_bias"][:] = x.T @ to_hidden, to_hidden.sum(axis=0)
        g["high"][:], g["high_bias"][:], g["low"][:] = hidden.T @ first, first.sum(axis=0), guided.T @ second
        squares += gradient.flat ** 2
        self.flat += rate * gradient.flat / np.sqrt(squares + 1e-10)


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def contexts(codes: np.ndarray, first: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Codes around the positions ``at``; 0 beyond the ends of their text."""
    text = np.searchsorted(first, at, side="right") - 1
    out = np.zeros((len(at), len(CONTEXT)), dtype=np.int32)
    for k, step in enumerate(CONTEXT):
        near = at + step
        inside = (near >= first[text]) & (near < first[text + 1])
        out[inside, k] = codes[near[inside]]
    return out


def _frequent_words(df: DataFrame, text_col: str) -> np.ndarray:
    """Hashes of the corpus's most frequent words, counted over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, text_col):
            found, times = np.unique(hash_words(texts, NON_WORD, lower=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["word", "times"])

    counts = df.select(text_col).mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "word").limit(DIGIT * DIGIT - RARE - 1).collect()
    return np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64)


def _train(df: DataFrame, text_col: str, frequent: np.ndarray, rounds: int) -> np.ndarray:
    """Weights after ``rounds`` passes, each over other words of every text."""
    weights = Network().flat
    for turn in range(rounds):

        def train(batches: Iterator[pa.RecordBatch], weights=weights, turn=turn) -> Iterator[pa.RecordBatch]:
            vocabulary, network = Vocabulary(frequent), Network(weights)
            squares, targets = np.full_like(network.flat, 1e-6), 0
            for _, texts in text_slices(batches, text_col):
                words = hash_words(texts, NON_WORD, lower=True)
                codes = vocabulary.codes(words.hashes)
                at = np.arange(turn * MASK_EVERY // rounds, len(codes), MASK_EVERY)
                around = contexts(codes, words.first, at)
                targets += len(at)
                for lo in range(0, len(at), TRAIN_BATCH):
                    network.step(around[lo: lo + TRAIN_BATCH], codes[at[lo: lo + TRAIN_BATCH]], squares)
            if targets:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(len(network.flat))), pa.array(network.flat.astype(float) * targets), pa.array(np.full(len(network.flat), targets)),
                ], names=["at", "value", "targets"])

        trained = df.select(text_col).mapInArrow(train, "at long, value double, targets long")
        mean = trained.groupBy("at").agg((F.sum("value") / F.sum("targets")).alias("value")).toPandas().sort_values("at")
        weights = mean["value"].to_numpy(dtype=np.float32) if len(mean) else weights
    return weights


def score_likelihood(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", rounds: int = 2) -> DataFrame:
    """One row per input row: id, ``n_words``, ``log_likelihood`` and ``mean_log_likelihood``.

    The network is trained on the given texts. A null text or one without words has
    a sum of 0 and a null mean. Repeated rows are each scored.
    """
    ship_package(df.sparkSession)
    frequent = _frequent_words(df, text_col)
    weights = _train(df, text_col, frequent, rounds)
    schema = df.select(id_col).schema.add("n_words", "long").add("log_likelihood", "double").add("mean_log_likelihood", "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = Vocabulary(frequent), Network(weights)
        for batch, texts in text_slices(batches, text_col):
            words = hash_words(texts, NON_WORD, lower=True)
            codes = vocabulary.codes(words.hashes)
            sums = np.zeros(len(codes) + 1)
            for lo in range(0, len(codes), SCORE_BATCH):
                at = np.arange(lo, min(lo + SCORE_BATCH, len(codes)))
                sums[at + 1] = network.log_likelihood(contexts(codes, words.first, at), codes[at])
            sums = np.cumsum(sums)
            n, total = np.diff(words.first), sums[words.first[1:]] - sums[words.first[:-1]]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(n), pa.array(np.where(n > 0, total, 0.0)), pa.array(total / np.maximum(n, 1), mask=n == 0),
            ], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(score, schema)
