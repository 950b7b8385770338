"""Queries over the stored quote archive (JSON array files)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickweave.operators import archive, signals
from tickweave.plans.signal_queries import SLOW, FAST
from tickweave.sinks import shared_folder, publish
from tickweave.sources import read_table
from tickweave.sources.archive import scan_json_arrays
from tickweave.streaming.ingest import PARTITION_COL, read_quote_table

REPLAY_AMOUNT = 1000


def archive_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Every element of every stored JSON array file, numbered in file order."""
    return scan_json_arrays(read_table(spark, folder, "quote_archive"))


def archive_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per array element: file, position and the element as JSON text."""
    return archive_elements(spark, folder)


def _replay(spark: SparkSession, folder: str, amount: int | None) -> tuple[DataFrame, int, bool]:
    """Publish archived elements in file order; return them with the send report."""
    msgs = archive.replay_messages(archive_elements(spark, folder), amount)
    topic = shared_folder(spark, "quote_topic")
    staged = f"{topic}-published"
    msgs.write.parquet(staged)
    published = spark.read.parquet(staged)
    sent, failed = publish(published.orderBy("file_name", "pos"), "message", "text", topic)
    return published, sent, failed


def _replay_all_or_fail(spark: SparkSession, folder: str, amount: int | None) -> DataFrame:
    published, _, failed = _replay(spark, folder, amount)
    if failed:
        raise RuntimeError("the replayed messages could not all be sent")
    return published


def archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the first 1000 archived records; return what was published."""
    return _replay_all_or_fail(spark, folder, REPLAY_AMOUNT)


def archive_replay_full(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every archived record in file order; return what was published."""
    return _replay_all_or_fail(spark, folder, None)


def replay_publish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of replayed messages sent and whether any send failed."""
    _, sent, failed = _replay(spark, folder, REPLAY_AMOUNT)
    return spark.createDataFrame([(sent, failed)], "sent bigint, failed boolean")


def backfill_quotes(spark: SparkSession, rows: DataFrame, table: str, new_table: bool = False) -> None:
    """Append archived quote rows to ``table`` (partitioned by Instrument),
    skipping elements already stored.

    An element is identified by ``(file_name, pos)``; only stored keys of the
    files being backfilled are compared (a semi-join on file name, which
    adaptive execution broadcasts when the file list turns out small), so
    re-running appends nothing and rows written by other jobs into the same
    instrument folders are never touched.
    ``new_table`` skips looking for stored rows in a table not yet written.
    """
    stored = None
    if not new_table:
        try:
            stored = spark.read.parquet(table).select("file_name", "pos")
        except AnalysisException:
            stored = None
    new_rows = rows
    if stored is not None:
        files = rows.select("file_name").distinct()
        known = stored.join(files, "file_name", "left_semi")
        new_rows = rows.join(known, ["file_name", "pos"], "left_anti")
    (new_rows.withColumn(PARTITION_COL, F.col("Instrument"))
             .write.mode("append").partitionBy(PARTITION_COL).parquet(table))


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill archived records into a quote table; a second run adds nothing."""
    rows = archive.archive_quotes(archive_elements(spark, folder))
    table = shared_folder(spark, "quote_backfill")
    backfill_quotes(spark, rows, table, new_table=True)
    backfill_quotes(spark, rows, table)
    return read_quote_table(spark, table).select(rows.columns)


def archive_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Crossover decisions (slow 60, fast 15) over the archived quotes."""
    return signals.crossover_signals(archive.archive_ticks(archive_elements(spark, folder)), SLOW, FAST)

