"""Stored JSON array files picked up as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.sources.archive import scan_json_arrays
from tickweave.streaming.runner import start


def stage_archive_files(files: DataFrame, folder: str) -> None:
    """Write each archived file's text as its own file under ``folder``.

    Files land in ``file_name=<name>`` folders, so a reader recovers the
    original name from the path.
    """
    files.select("content", "file_name").repartition("file_name").write.partitionBy("file_name").text(folder)


def read_archive_stream(spark: SparkSession, folder: str, files_per_trigger: int = 500) -> DataFrame:
    """New files under ``folder`` as ``(file_name, content)``, ``files_per_trigger`` per batch, read side by side."""
    raw = (spark.readStream.schema("value string, file_name string")
           .option("maxFilesPerTrigger", files_per_trigger).text(folder, wholetext=True))
    return raw.select("file_name", F.col("value").alias("content"))


def start_archive_scan(files: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Scan each new file into elements; the source's checkpoint records
    processed files, so a restart skips them."""
    writer = scan_json_arrays(files).writeStream.format("parquet").option("path", table).outputMode("append")
    return start(writer, checkpoint, trigger, "archive_scan", files.sparkSession)
