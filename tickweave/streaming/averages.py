"""Streaming moving averages over minute panes.

The streaming aggregation keeps one state row per instrument-minute
(``ask_sum``, ``ask_n``); no watermark, so a late tick updates its pane and
every window containing it.  Two ways to publish:

- snapshots (complete mode): after each micro-batch the whole pane table is
  handed to a batch function deriving windows, current averages or pairs,
  and the snapshot is written into the batch's own partition;
- updates (update mode): each batch gets only the panes it changed, derives
  rows from them and appends them to an update log read as newest-per-key.
This replaces a sliding ``F.window`` aggregation, which would copy every
tick into N windows and keep N state rows per minute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tickweave.operators.averages import minute_panes
from tickweave.sinks import write_batch
from tickweave.streaming.runner import start


def start_pane_snapshots(ticks: DataFrame, snapshot: Callable[[DataFrame], DataFrame], table: str,
                         checkpoint: str, trigger: dict | None = None, name: str = "pane_snapshots") -> StreamingQuery:
    """Publish ``snapshot(panes)`` after every micro-batch."""
    def sink(panes: DataFrame, batch_id: int) -> None:
        write_batch(snapshot(panes), table, batch_id)

    writer = minute_panes(ticks).writeStream.outputMode("complete").foreachBatch(sink)
    return start(writer, checkpoint, trigger, name, ticks.sparkSession)


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The snapshot written by the newest micro-batch."""
    snaps = spark.read.parquet(table)
    newest = snaps.agg(F.max("batch_id")).first()[0]
    return snaps.where(F.col("batch_id") == newest).drop("batch_id")


def start_pane_updates(ticks: DataFrame, derive: Callable[[DataFrame], DataFrame], table: str, checkpoint: str,
                       trigger: dict | None = None, name: str = "pane_updates") -> StreamingQuery:
    """Write ``derive(updated panes)`` after every micro-batch.

    Update mode hands each batch only the panes it changed, so the work per
    batch follows the batch, not the history.  Rows land in the batch's own
    partition; readers take the newest row per key (:func:`latest_rows`).
    """
    def sink(panes: DataFrame, batch_id: int) -> None:
        write_batch(derive(panes), table, batch_id)

    writer = minute_panes(ticks).writeStream.outputMode("update").foreachBatch(sink)
    return start(writer, checkpoint, trigger, name, ticks.sparkSession)


def latest_rows(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """Newest version of each keyed row in an update log written per batch."""
    log = spark.read.parquet(table)
    others = [c for c in log.columns if c not in key and c != "batch_id"]
    newest = log.groupBy(*key).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
    return newest.select(*key, *[F.col("_row")[c].alias(c) for c in others])


MINUTES_PER_DAY = 1440


def start_pair_updates(ticks: DataFrame, slow: int, fast: int, folder: str, checkpoint: str,
                       trigger: dict | None = None, name: str = "pair_updates") -> StreamingQuery:
    """Slow/fast pairs kept as an update log, recomputed only where panes changed.

    Each micro-batch receives the panes it updated (update mode).  They are
    appended to a pane log partitioned by instrument and day; the pairs whose
    windows contain an updated minute are recomputed from the log, reading
    only the affected instrument-days (a join on the partition columns), and
    appended to a pair log.  A small log of each instrument's first minute drives the warm-up: when an earlier minute arrives, the old
    first minute becomes a pair and is recomputed too.  Work per batch
    follows the batch, not the history; a replayed batch rewrites equal rows.
    """
    from tickweave.operators.signals import pair_columns, pane_pairs

    longest = max(slow, fast)
    panes_log, firsts_log, pairs_log = f"{folder}/panes", f"{folder}/first_minutes", f"{folder}/pairs"

    def sink(updated: DataFrame, batch_id: int) -> None:
        spark = updated.sparkSession
        upd = updated.select("Instrument", "minute", "ask_sum", "ask_n").persist()
        day = F.floor(F.col("minute") / MINUTES_PER_DAY).cast("bigint")
        (upd.select("*", day.alias("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
            .write.mode("append").partitionBy("Instrument", "day").parquet(panes_log))

        batch_first = upd.groupBy("Instrument").agg(F.min("minute").alias("first_minute"))
        try:
            known = spark.read.parquet(firsts_log).groupBy("Instrument").agg(F.min("first_minute").alias("old_first"))
        except AnalysisException:
            known = None
        moved = None
        if known is not None:
            moved = batch_first.join(known, "Instrument").where(F.col("first_minute") < F.col("old_first")) \
                .select("Instrument", F.col("old_first").alias("minute"))
        write_batch(batch_first, firsts_log, batch_id)

        touched = upd.select("Instrument", "minute")
        if moved is not None:
            touched = touched.unionByName(moved)
        ends = touched.select("Instrument", F.explode(F.sequence(F.col("minute"), F.col("minute") + longest - 1))
                              .alias("minute")).distinct()
        days = touched.select("Instrument", F.explode(F.sequence(
            F.floor((F.col("minute") - longest + 1) / MINUTES_PER_DAY).cast("bigint"),
            F.floor((F.col("minute") + longest - 1) / MINUTES_PER_DAY).cast("bigint"))).alias("day")).distinct()
        log = spark.read.parquet(panes_log).join(days, ["Instrument", "day"])
        current = log.groupBy("Instrument", "minute").agg(
            F.max_by(F.struct("ask_sum", "ask_n"), "batch_id").alias("p")).select(
            "Instrument", "minute", "p.ask_sum", "p.ask_n")
        firsts = spark.read.parquet(firsts_log).groupBy("Instrument").agg(F.min("first_minute").alias("first"))
        sums = pane_pairs(current, slow, fast, warm_up=False)
        pairs = sums.join(ends, ["Instrument", "minute"]).join(firsts, "Instrument") \
            .where(F.col("minute") > F.col("first"))
        write_batch(pair_columns(pairs), pairs_log, batch_id)
        upd.unpersist()

    writer = minute_panes(ticks).writeStream.outputMode("update").foreachBatch(sink)
    return start(writer, checkpoint, trigger, name, ticks.sparkSession)
