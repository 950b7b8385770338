"""Stored JSON array files: one row per array element.

A file's whole text is one JSON array.  It is parsed with ``from_json`` into
``array<variant>`` so every element keeps its exact JSON form (objects,
strings, numbers with their value, JSON null); ``posexplode`` numbers the
elements in file order.  A file that is not a complete JSON array, or holds
more than one, contributes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickweave.functions import single_json


def scan_json_arrays(files: DataFrame, name_col: str = "file_name", content_col: str = "content") -> DataFrame:
    """``(file_name, pos, element)``; element is compact JSON text, null for JSON null.

    An element that repeats a key keeps the key's last value.  This sets
    ``spark.sql.variant.allowDuplicateKeys`` in the session: without it, one
    such element would void its whole file.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    arrays = files.select(F.col(name_col).alias("file_name"),
                          F.from_json(single_json(content_col), "array<variant>").alias("elements"))
    items = arrays.select("file_name", F.posexplode("elements").alias("pos", "value"))
    element = F.when(~F.is_variant_null("value"), F.to_json("value"))
    return items.select("file_name", F.col("pos").cast("int").alias("pos"), element.alias("element"))


def read_json_array_files(spark: SparkSession, path: str) -> DataFrame:
    """Whole-text scan of JSON array files under ``path``: ``(file_name, content)``."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
