"""Streaming queries run as bounded replays of the stored message tables.

Jobs that take messages in any order stream the stored files themselves.
Where batches of 500 events matter, the table is first published as a file
topic, in arrival order if the job's result depends on it.  Each job runs
with an ``availableNow`` trigger and the query returns what its sink holds
once the stream is drained.  Restart queries stop the job after some
committed batches, the crossover job once it has found a decision, and start
it again on the same checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickweave.operators import averages
from tickweave.operators.batches import ARRIVAL_ORDER
from tickweave.plans.signal_queries import (BATCH_SIZE, FAST, SLIDE_SPAN, SLOW, USER, WATERMARK_DELAY_MINUTES,
                                            check_arguments)
from tickweave.sinks import shared_folder
from tickweave.sources import read_table
from tickweave.sources.file_topic import (append_end_markers, publish, publish_ordered, publish_records,
                                          read_file_topic, read_records, reader_folders)
from tickweave.sources.tables import stream_table
from tickweave.streaming import archive, ingest, posts
from tickweave.streaming import averages as stream_averages
from tickweave.streaming import signals as stream_signals
from tickweave.operators.quotes import valid_ticks
from tickweave.streaming.runner import DRAIN_TRIGGER, drain, drain_all, stop_after

RESTART_AFTER_BATCHES = 2
# How many files of 500 events a restarted ingest takes at once.
BACKLOG_FILES = 1000
# Messages that do not depend on one another are streamed by several readers, one for every ten micro-batches.
MOST_READERS = 8
# Tasks of the crossover jobs' keyed step: starting a task takes longer than its share of 500 messages.
STATE_PARTITIONS = 2
USER_COLUMNS = "id string, username string, name string, created_at string"
# When the topic reader subscribes: messages of before are history to it.
SUBSCRIBED = "2026-03-03 00:00:00+00:00"


def replay_topic(spark: SparkSession, folder: str, table: str, ordered: bool = False,
                 end_markers: bool = False) -> tuple[str, object]:
    """Publish ``table`` as a file topic; return its path and schema."""
    source = read_table(spark, folder, table)
    topic = shared_folder(spark, f"{table}_topic")
    if ordered:
        publish_ordered(source, topic, ARRIVAL_ORDER, BATCH_SIZE)
    else:
        publish(source, topic, BATCH_SIZE)
    if end_markers:
        append_end_markers(spark, topic, source.schema)
    return topic, source.schema


def shared_topic(spark: SparkSession, folder: str, table: str, ordered: bool = False) -> list[DataFrame]:
    """Publish ``table`` as a file topic; return a stream for each of its readers.

    Every micro-batch of every reader takes one file, 500 events at most.  A
    micro-batch this small takes its time to plan and commit, not to compute,
    so readers that work side by side are what makes a long topic faster.
    """
    source = read_table(spark, folder, table)
    topic = shared_folder(spark, f"{table}_topic")
    readers = min(max(source.count() // (10 * BATCH_SIZE), 1), MOST_READERS)
    if ordered:
        publish_ordered(source, topic, ARRIVAL_ORDER, BATCH_SIZE, readers)
    else:
        publish(source, topic, BATCH_SIZE, readers)
    return [_stream(spark, part, source.schema) for part in reader_folders(topic, readers)]


def _stream(spark: SparkSession, topic: str, schema, files: int = 1) -> DataFrame:
    """The file topic as a stream, one file (500 events) per micro-batch unless told otherwise."""
    return read_file_topic(spark, topic, schema, files)


def quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream every quote message into a parsed quote table partitioned by instrument."""
    messages = stream_table(spark, folder, "quote_messages")
    out = shared_folder(spark, "quote_table")
    drain(ingest.start_quote_ingest(messages, out, f"{out}-checkpoint", DRAIN_TRIGGER))
    return ingest.read_quote_table(spark, out)


def quote_ingest_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The quote ingest stopped after some small batches and resumed from its checkpoint.

    The restarted job takes the backlog in large micro-batches, as each one
    writes files for every instrument.
    """
    topic, schema = replay_topic(spark, folder, "quote_messages")
    out = shared_folder(spark, "quote_table")
    checkpoint = f"{out}-checkpoint"
    first = ingest.start_quote_ingest(_stream(spark, topic, schema), out, checkpoint, {"processingTime": "0 seconds"})
    stop_after(first, RESTART_AFTER_BATCHES)
    drain(ingest.start_quote_ingest(_stream(spark, topic, schema, BACKLOG_FILES), out, checkpoint, DRAIN_TRIGGER))
    return ingest.read_quote_table(spark, out)


def ingest_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The micro-batch that delivered each quote message (at most 500 per batch).

    Readers take turns at the blocks of the arrival order, so their
    micro-batches are numbered in turns too.
    """
    streams = shared_topic(spark, folder, "quote_messages", ordered=True)
    out = shared_folder(spark, "batch_ledger")
    drain_all([ingest.start_batch_ledger(stream, f"{out}/reader={i}", f"{out}-checkpoint/{i}", DRAIN_TRIGGER,
                                         f"batch_ledger_{i}") for i, stream in enumerate(streams)])
    stored = spark.read.schema("partition string, sequenceNumber bigint, enqueuedTime timestamp, reader int, "
                               "batch_id bigint").parquet(out)
    number = F.col("batch_id") * len(streams) + F.col("reader")
    return stored.select("partition", "sequenceNumber", "enqueuedTime", number.alias("batch_id"))


def stream_distinct_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct instrument names seen on the quote stream."""
    messages = stream_table(spark, folder, "quote_messages")
    out = shared_folder(spark, "instruments")
    drain(ingest.start_distinct_instruments(messages, out, f"{out}-checkpoint", DRAIN_TRIGGER))
    return spark.read.parquet(out).select("Instrument")


def post_users_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Users streamed out of the post topic, each batch shown on the console."""
    streams = shared_topic(spark, folder, "post_messages")
    out = shared_folder(spark, "post_users_shown")
    drain_all([posts.start_user_display(stream, f"{out}/reader={i}", f"{out}-checkpoint/{i}", DRAIN_TRIGGER,
                                        f"post_users_{i}") for i, stream in enumerate(streams)])
    return spark.read.schema(USER_COLUMNS).parquet(out).select("id", "username", "name", "created_at")


def post_users_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The post user stream written to a table, stopped and resumed from its checkpoint.

    Each reader has its own part of the table, with its own record of what is
    committed.
    """
    streams = shared_topic(spark, folder, "post_messages")
    out = shared_folder(spark, "post_users")
    parts = [f"{out}/{i}" for i in range(len(streams))]

    def run(trigger):
        return [posts.start_user_table(stream, part, f"{out}-checkpoint/{i}", trigger, f"post_user_table_{i}")
                for i, (stream, part) in enumerate(zip(streams, parts))]
    for query in run({"processingTime": "0 seconds"}):
        stop_after(query, RESTART_AFTER_BATCHES)
    drain_all(run(DRAIN_TRIGGER))
    return reduce(DataFrame.union, [spark.read.schema(USER_COLUMNS).parquet(part) for part in parts])


def _pane_job(spark: SparkSession, folder: str, snapshot, name: str) -> DataFrame:
    """Run a pane-snapshot stream over the quote topic; return the last snapshot."""
    out = shared_folder(spark, name)
    ticks = valid_ticks(stream_table(spark, folder, "quote_messages"))
    drain(stream_averages.start_pane_snapshots(ticks, snapshot, out, f"{out}-checkpoint", DRAIN_TRIGGER, name))
    return stream_averages.latest_snapshot(spark, out)


def stream_sliding_average(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute sliding averages republished after every micro-batch."""
    return _pane_job(spark, folder, lambda p: averages.sliding_from_panes(p, SLIDE_SPAN), "sliding_windows")


def stream_tumbling_average(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute averages kept as an update log: each batch writes only the
    minutes it changed; the newest row per (instrument, minute) wins."""
    out = shared_folder(spark, "minute_windows")
    ticks = valid_ticks(stream_table(spark, folder, "quote_messages"))
    drain(stream_averages.start_pane_updates(ticks, averages.tumbling_from_panes, out, f"{out}-checkpoint",
                                             DRAIN_TRIGGER, "minute_windows"))
    return stream_averages.latest_rows(spark, out, ["Instrument", "start"]).select(
        "Instrument", "start", "end", "ask_avg", "tick_count")


def stream_current_average(spark: SparkSession, folder: str) -> DataFrame:
    """Current 15-minute averages published after every micro-batch."""
    return _pane_job(spark, folder, lambda p: averages.current_from_panes(p, SLIDE_SPAN), "current_averages")


def stream_average_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Slow and fast average pairs from one streaming pass over the quotes.

    Each batch recomputes only the pairs whose windows it changed; the newest
    row per instrument and window end counts.
    """
    out = shared_folder(spark, "average_pairs")
    ticks = valid_ticks(stream_table(spark, folder, "quote_messages"))
    drain(stream_averages.start_pair_updates(ticks, SLOW, FAST, out, f"{out}-checkpoint", DRAIN_TRIGGER))
    return stream_averages.latest_rows(spark, f"{out}/pairs", ["Instrument", "end"]).select(
        "Instrument", "end", "slow_avg", "fast_avg")


def _signal_job(spark: SparkSession, folder: str, restart: bool) -> DataFrame:
    """Run the keyed-state crossover stream, optionally restarting it mid-stream."""
    topic, schema = replay_topic(spark, folder, "quote_messages", ordered=True, end_markers=True)
    out = shared_folder(spark, "crossover_stream")
    averages_table, decisions_table, checkpoint = f"{out}/averages", f"{out}/decisions", f"{out}/checkpoint"

    def run(trigger):
        return stream_signals.start_crossover_job(_stream(spark, topic, schema), SLOW, FAST, USER, averages_table,
                                                  decisions_table, checkpoint, delay_minutes=WATERMARK_DELAY_MINUTES,
                                                  trigger=trigger, end_markers=True, state_partitions=STATE_PARTITIONS)
    if restart:
        # Only a job that has found a decision holds regimes, which the restart must keep.
        stop_after(run({"processingTime": "0 seconds"}), RESTART_AFTER_BATCHES,
                   reached=lambda: not stream_signals.read_decisions(spark, decisions_table).isEmpty())
    drain(run(DRAIN_TRIGGER))
    return stream_signals.read_decisions(spark, decisions_table)


def stream_signals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed crossover decisions with regime state carried across batches."""
    return _signal_job(spark, folder, restart=False)


def stream_signals_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The streamed crossover job stopped mid-stream and resumed from its checkpoint."""
    return _signal_job(spark, folder, restart=True)


def live_crossover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair with its decision, made by the batch of 500 messages that first reaches the minute.

    The job prints its records as they arise and stores averages and decisions
    apart; the result joins what it stored.
    """
    check_arguments(spark)
    topic, schema = replay_topic(spark, folder, "quote_messages", ordered=True)
    out = shared_folder(spark, "live_crossover")
    drain(stream_signals.start_live_crossover_job(_stream(spark, topic, schema), SLOW, FAST, USER, f"{out}/averages",
                                                  f"{out}/decisions", f"{out}/checkpoint", trigger=DRAIN_TRIGGER,
                                                  state_partitions=STATE_PARTITIONS))
    return stream_signals.read_pairs(spark, f"{out}/averages", f"{out}/decisions")


def live_topic_read(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that reach the quote topic after the job subscribed at its end, at most 500 per micro-batch.

    The topic first holds the messages of before ``SUBSCRIBED``; the others
    are published once the job has taken its place behind them.  Each topic
    partition has its own reader, unless there are more than ``MOST_READERS``.
    """
    records = read_table(spark, folder, "quote_messages").select(
        F.col("body").alias("value"), F.col("partition").cast("int").alias("partition"),
        F.col("sequenceNumber").alias("offset"), F.col("enqueuedTime").alias("timestamp"))
    earlier = F.col("timestamp") < F.lit(SUBSCRIBED).cast("timestamp")
    partitions = sorted(row.partition for row in records.select("partition").distinct().collect())
    topic, out = shared_folder(spark, "record_topic"), shared_folder(spark, "topic_copy")
    shares = [partitions[i::MOST_READERS] for i in range(min(len(partitions), MOST_READERS))]
    size = BATCH_SIZE // max(map(len, shares), default=1)
    publish_records(records.where(earlier), topic, size)
    for i, share in enumerate(shares):
        ingest.subscribe_at_end(read_records(spark, topic, share, 1_000_000), f"{out}-checkpoint/{i}")
    publish_records(records.where(~earlier), topic, size)
    drain_all([ingest.start_topic_copy(read_records(spark, topic, share), f"{out}/reader={i}", f"{out}-checkpoint/{i}",
                                       DRAIN_TRIGGER, f"topic_copy_{i}") for i, share in enumerate(shares)])
    stored = spark.read.schema("body binary, partition string, sequenceNumber bigint, enqueuedTime timestamp, "
                               "reader int, batch_id bigint").parquet(out)
    number = F.col("batch_id") * len(shares) + F.col("reader")
    return stored.select("body", "partition", "sequenceNumber", "enqueuedTime", number.alias("batch_id"))


def archive_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scan archive files as a file stream; a second run on the same
    checkpoint finds no new files."""
    staged = shared_folder(spark, "archive_files")
    archive.stage_archive_files(read_table(spark, folder, "quote_archive"), staged)
    out = shared_folder(spark, "archive_elements")
    checkpoint = f"{out}-checkpoint"
    for _ in range(2):
        drain(archive.start_archive_scan(archive.read_archive_stream(spark, staged), out, checkpoint, DRAIN_TRIGGER))
    return spark.read.parquet(out).select("file_name", "pos", "element")

