"""Queries over word samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave.operators import words
from tickweave.sources import read_table


def word_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The stored word sample table."""
    return read_table(spark, folder, "word_samples")


def long_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of strings longer than three UTF-16 code units."""
    return words.long_word_count(word_samples(spark, folder))


def long_words(spark: SparkSession, folder: str) -> DataFrame:
    """Strings longer than three UTF-16 code units."""
    return words.long_words(word_samples(spark, folder)).select("sample_id", "word")


def utf16_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Each string's length in UTF-16 code units and in code points."""
    return words.string_lengths(word_samples(spark, folder))
