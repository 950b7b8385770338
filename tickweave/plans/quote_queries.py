"""Queries over the quote message table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickweave.functions import utc_date
from tickweave.operators import quotes
from tickweave.schemas import LQX_INSTRUMENTS
from tickweave.sinks import shared_folder, write_partitioned, merge_versioned
from tickweave.sources import read_table

QUOTES = "quote_messages"

# Allow-list of the instrument filter example: items are kept as typed, so
# the third one carries a leading blank.
FILTER_INSTRUMENTS = "EURUSD.LQX,GBPUSD.LQX, USDJPY.LQX"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored quote message table."""
    return read_table(spark, folder, QUOTES)


def message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope with the body decoded to text."""
    return quotes.decode_envelope(messages(spark, folder))


def quote_parse(spark: SparkSession, folder: str) -> DataFrame:
    """18 quote fields as text per message; malformed bodies give all-null rows."""
    return quotes.parse_quotes(messages(spark, folder))


def quote_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status per distinct event; non-ok events are also written to a quarantine table.

    Bodies are parsed once: the classification is written partitioned by
    status, the quarantine is copied from its non-ok partitions (pruned
    reads, no re-parsing) and the result is read back from the written table.
    """
    # Copies of an event are equal in every column, so they classify alike:
    # classifying first lets the de-duplication shuffle carry only the small
    # status rows instead of message bodies.
    # The body and offset stay with messages that go to quarantine only.
    status = quotes.dedup_events(quotes.quote_status(messages(spark, folder), with_rejected=True))
    classified = shared_folder(spark, "quote_status")
    write_partitioned(status, classified, ["status"])
    written = spark.read.schema(status.schema).parquet(classified)
    write_partitioned(written.where(F.col("status") != "ok"), shared_folder(spark, "quote_quarantine"), ["status"])
    return written.select("partition", "sequenceNumber", "enqueuedTime", "status")


def message_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per broker event: redelivered copies removed, resends kept."""
    return quotes.dedup_events(messages(spark, folder)).select(
        "sequenceNumber", "partition", "offset", "enqueuedTime", "body")


def raw_message_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive raw envelopes by UTC enqueue date and partition; count each folder.

    The counts are computed from the files read back, so they check the
    write as well.
    """
    raw = messages(spark, folder)
    target = shared_folder(spark, "raw_message_archive")
    dated = raw.withColumn("enqueued_date", utc_date("enqueuedTime"))
    write_partitioned(dated, target, ["enqueued_date", "partition"])
    back = spark.read.schema(dated.schema).parquet(target)
    return back.groupBy("enqueued_date", "partition").agg(
        F.count("*").alias("message_count"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("body_bytes"),
    )


def latest_quote_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest usable tick per instrument into a latest-rates table."""
    ticks = quotes.valid_ticks(messages(spark, folder), LQX_INSTRUMENTS, keep=("enqueuedTime",),
                               text_fields=("Bid", "Ask"))
    updates = ticks.select("Instrument", "AskTime", F.col("Bid_text").alias("Bid"),
                           F.col("Ask_text").alias("Ask"), "enqueuedTime")
    table = shared_folder(spark, "latest_quotes")
    return merge_versioned(spark, table, updates, ["Instrument"], [F.col("AskTime"), F.col("enqueuedTime")])


def distinct_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct instrument names carried by quote bodies, exactly as written."""
    return quotes.distinct_instruments(quotes.parse_quotes(messages(spark, folder), keep=(), fields=["Instrument"]))


def instrument_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed quotes whose instrument is in a comma-separated allow-list, items kept as typed."""
    parsed = quotes.parse_quotes(messages(spark, folder), keep=("partition", "sequenceNumber"),
                                 fields=["Instrument", "AskTime", "Ask"])
    return quotes.filter_instruments(parsed, FILTER_INSTRUMENTS)


def price_series(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price series (Instrument, AskTime, Ask) of the 24 instruments."""
    return quotes.valid_ticks(messages(spark, folder), LQX_INSTRUMENTS)


def single_instrument_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Price series of one instrument."""
    return quotes.valid_ticks(messages(spark, folder), ["EURUSD.LQX"]).select("AskTime", "Ask")


def quote_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The three quote time fields as UTC timestamps; bad text gives null."""
    parsed = quotes.parse_quotes(messages(spark, folder), keep=("partition", "sequenceNumber"),
                                 fields=["BidTime", "TradeTime", "AskTime"])
    return quotes.typed_times(parsed)


def quote_number_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Price fields as doubles and counters as bigint; bad text gives null."""
    return quotes.typed_numbers(quotes.parse_quotes(messages(spark, folder), keep=("partition", "sequenceNumber")))


def record_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each parsed quote object as compact JSON without null fields."""
    objects = quotes.object_messages(messages(spark, folder))
    return quotes.quote_json(quotes.parse_quotes(objects, keep=("partition", "sequenceNumber")))
