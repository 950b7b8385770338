"""String length counts, in UTF-16 code units as the JVM measures strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickweave.functions import utf16_length, code_points


def long_words(words: DataFrame, min_length: int = 3, column: str = "word") -> DataFrame:
    """Rows whose word is longer than ``min_length`` UTF-16 code units."""
    return words.where(utf16_length(column) > min_length)


def long_word_count(words: DataFrame, min_length: int = 3, column: str = "word") -> DataFrame:
    """One row, also on empty input: the number of long words."""
    return long_words(words, min_length, column).agg(F.count(column).alias("long_words"))


def string_lengths(words: DataFrame, key: str = "sample_id", column: str = "word") -> DataFrame:
    """UTF-16 length and code-point count of each string."""
    return words.select(key, utf16_length(column).alias("utf16_length"), code_points(column).alias("code_points"))
