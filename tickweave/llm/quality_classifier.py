"""Text quality from gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm import boosted_trees

#: Labelled documents a model is fitted on.
MAX_TRAINING_ROWS = 12000

STATISTICS = ["bytes", "words", "lines", "upper", "lower", "digit", "space", "newline", "full_stop", "comma", "quote",
              "bracket", "symbol", "other_mark", "non_ascii", "word_bytes", "longest_word", "distinct_words",
              "top_word", "doubled_words", "distinct_lines", "longest_line", "marked_words"]

#: Byte classes, each measured as a share of all bytes.
BYTE_CLASSES = [bytes(range(65, 91)), bytes(range(97, 123)), b"0123456789", b" \t\r\v\f", b"\n", b".!?", b",;:",
                b"'\"`", b"()[]{}", b"#*$%&|<>", b"+-/=@\\^_~", bytes(range(128, 256))]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text, taken over the whole text; a null text counts as empty."""
    classes = np.zeros((256, len(BYTE_CLASSES)))
    for k, members in enumerate(BYTE_CLASSES):
        classes[list(members), k] = 1
    rows = np.zeros((len(texts), len(STATISTICS)))
    for row, value in zip(rows, texts.cast(pa.binary())):
        text = value.as_py() or b""
        words = text.split()
        if not words:
            row[0] = len(text)
            continue
        lines = [line for line in text.split(b"\n") if line]
        counts, sizes = Counter(words), list(map(len, words))
        row[:] = [
            np.log1p(len(text)), np.log1p(len(words)), np.log1p(len(lines)),
            *(np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ classes / len(text)),
            sum(sizes) / len(words), np.log1p(max(sizes)), len(counts) / len(words),
            max(counts.values()) / len(words), sum(map(bytes.__eq__, words, words[1:])) / len(words),
            len(set(lines)) / len(lines), np.log1p(max(map(len, lines))),
            sum(not word[-1:].isalnum() and word[-1] < 128 for word in words) / len(words),
        ]
    return rows


def fit(sample: DataFrame) -> boosted_trees.Forest:
    """Fit trees on ``sample (doc_id, text, label)``, whose row count the caller bounds.

    The statistics are computed where the texts are; the driver receives one
    short row of numbers for each sampled document.
    """
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))

    learned = sample.select("doc_id", statistics("text").alias("row"), "label").toArrow().sort_by("doc_id")
    rows = np.array(learned["row"].to_pylist(), float).reshape(-1, len(STATISTICS))
    return boosted_trees.fit(rows, learned["label"].to_numpy().astype(float))


def quality(text: Column, forest: boosted_trees.Forest) -> Column:
    """Probability that a text is of good quality, from 0 to 1; null texts score as empty ones."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(forest.probability(text_statistics(texts)))

    return score(text)
