"""Stored Parquet tables, one folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps the scan columnar: later projections are pruned into the
    scan by Catalyst.  Tasks follow the stored splits at every size.
    """
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """Stream the stored files of table ``name``, which all tasks read side by side.

    File streams take a folder or a pattern.  The path is given as a pattern
    that matches only itself, so that a table stored as one file works too.
    """
    path = table_path(folder, name)
    return (spark.readStream.schema(spark.read.parquet(path).schema)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(f"{path[:-1]}[{path[-1]}]"))


def local_strings(spark: SparkSession, values, column: str = "word") -> DataFrame:
    """A small local list of strings as a one-column table.

    The schema is explicit so an empty list still gives a typed, empty table.
    """
    return spark.createDataFrame([(v,) for v in values], f"{column} string")
