"""Vectorised word splitting and hashing over whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in groups of about this many bytes, which bounds the working arrays.
BLOCK_BYTES = 1 << 20
#: Leading bytes of a word that stand for its inflected forms.
STEM_BYTES = 5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def letter_table() -> np.ndarray:
    """Byte to letter code: A-Z as a-z; digits, letters and non-ASCII bytes kept; 0 for separators."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[:ord("0")] = table[ord("9") + 1:ord("A")] = table[ord("Z") + 1:ord("a")] = table[ord("z") + 1:128] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and where each text starts (one entry more than texts); null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data or b"", np.uint8), starts


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash every word of every text, in groups of consecutive texts.

    Yields the group's first text, the number of words of each of its texts,
    the 64-bit hashes of these words in order, and the hashes of their stems
    (first ``STEM_BYTES`` bytes).  A word is a run of ASCII letters, digits
    and non-ASCII characters, A-Z lower-cased.
    """
    table = letter_table()
    data, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_BYTES, "right")) - 1)
        letters = table[data[starts[first]:starts[last]]]
        bounds = starts[first:last + 1] - starts[first]
        inside = letters != 0
        breaks = np.zeros(len(letters) + 1, bool)
        breaks[bounds] = True
        before, after = np.roll(inside, 1), np.roll(inside, -1)
        begin = np.flatnonzero(inside & (~before | breaks[:-1]))
        end = np.flatnonzero(inside & (~after | breaks[1:]))
        # The words' polynomials, from one running sum: divided by the power at which each word starts.
        powers = np.full(len(letters) + 1, _BASE, np.uint64)
        powers[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64),
                               np.cumsum(letters * np.multiply.accumulate(powers)[:-1], dtype=np.uint64)])
        powers[1:] = _BASE_INVERSE
        scale = np.multiply.accumulate(powers)[begin]
        words = mix((sums[end + 1] - sums[begin]) * scale)
        stems = mix((sums[np.minimum(end + 1, begin + STEM_BYTES)] - sums[begin]) * scale)
        yield first, np.diff(np.searchsorted(begin, bounds)), words, stems
        first = last
