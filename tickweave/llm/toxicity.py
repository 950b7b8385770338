"""Toxicity scores from a sparse linear model over hashed word n-grams and skip-grams.

The model is logistic regression trained online with FTRL-proximal: every
coordinate has its own learning rate and the L1 penalty keeps most weights at
exactly zero, so the trained model is small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.word_hashes import hashed_words, mix

#: Hashed feature space; also the bound on the size of the trained model.
FEATURE_BITS = 20
#: Labelled documents a model is fitted on, and passes over them.
MAX_TRAINING_ROWS = 9000
EPOCHS = 2
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 1.0


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashed features of each text, in groups: first text, number of texts, each feature's text and index.

    Features are single words, their stems, pairs of neighbours, and pairs that skip one word.
    """
    for first, counts, words, stems in hashed_words(texts):
        text = np.repeat(np.arange(len(counts)), counts)
        found = [(text, words), (text, ~stems)]
        for distance, salt in ((1, 0x51ED270B0A1F39C1), (2, 0x2545F4914F6CDD1D)):
            same = text[distance:] == text[:-distance]
            pair = mix(words[:-distance] * np.uint64(salt) + words[distance:])
            found.append((text[distance:][same], pair[same]))
        index = np.concatenate([x for _, x in found]) >> np.uint64(64 - FEATURE_BITS)
        yield first, len(counts), np.concatenate([t for t, _ in found]), index.astype(np.int64)


class FtrlProximal:
    """Online logistic regression with per-coordinate rates and L1/L2 penalties; index -1 is the bias, free of L1."""

    def __init__(self) -> None:
        self.z = np.zeros((1 << FEATURE_BITS) + 1)
        self.n = np.zeros((1 << FEATURE_BITS) + 1)

    def weights(self, index: np.ndarray) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        bias = index % len(self.z) == len(self.z) - 1
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(bias, 0, L1), 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, index: np.ndarray, label: int) -> None:
        """One step on a document given by its distinct feature indices."""
        index = np.append(index, -1)
        weights = self.weights(index)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        rate = (np.sqrt(self.n[index] + gradient ** 2) - np.sqrt(self.n[index])) / ALPHA
        self.z[index] += gradient - rate * weights
        self.n[index] += gradient ** 2


def fit(sample: DataFrame) -> np.ndarray:
    """Train on ``sample (doc_id, text, label)`` and return all weights, the bias last.

    The bounded sample streams through one task, once for each epoch, in an
    order fixed by hashes; only the non-zero weights come back.  Without rows
    the bias is so low that every score is 0.
    """
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FtrlProximal()
        for batch in batches:
            labels = batch["label"].to_pylist()
            for first, size, text, index in features(batch["text"]):
                order = np.argsort(text, kind="stable")
                parts = np.split(index[order], np.searchsorted(text[order], np.arange(1, size)))
                for k, part in enumerate(parts):
                    model.learn(np.unique(part), labels[first + k])
        weights = model.weights(np.arange(len(model.z)))
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], names=["feature", "weight"])

    passes = (sample.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(EPOCHS))))
              .repartition(1).sortWithinPartitions("epoch", F.xxhash64("doc_id", "epoch"), "doc_id")
              .select("text", "label"))
    learned = passes.mapInArrow(train, "feature long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1)
    weights[learned["feature"].to_numpy()] = learned["weight"].to_numpy()
    if not weights[-1]:
        weights[-1] = -99.0
    return weights


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is toxic, from 0 to 1; empty and null texts get the score of no evidence.

    Every word of the text counts; a feature counts once however often it occurs.
    """
    kept = np.flatnonzero(weights)
    values = weights[kept]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros((1 << FEATURE_BITS) + 1)
        table[kept] = values
        for texts in batches:
            total = np.full(len(texts), table[-1])
            for first, size, text, index in features(texts):
                used = table[index] != 0
                distinct = np.unique(text[used] << FEATURE_BITS | index[used])
                total[first:first + size] += np.bincount(
                    distinct >> FEATURE_BITS, table[distinct & (1 << FEATURE_BITS) - 1], size)
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))

    return score(text)
