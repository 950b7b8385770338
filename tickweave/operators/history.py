"""Price tables built from quotes: bars of several lengths, and a history merged from two sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tickweave.functions import minute_of, minute_start, plain_decimal, strict_timestamp
from tickweave.operators.quotes import quote_fields
from tickweave.schemas import LQX_INSTRUMENTS

HISTORY_FIELDS = ["Instrument", "AskTime", "Bid", "Ask"]
ARRIVAL = ("enqueuedTime", "partition", "sequenceNumber")


def price_bars(ticks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """``(Instrument, bar_minutes, start, open, high, low, close, tick_count)`` for bars of several lengths in minutes.

    Ticks carry their arrival columns, which order those of one AskTime.  Each
    is read once, into its minute; longer bars merge minutes, so a hot
    instrument never meets in one task.
    """
    moment = F.struct("AskTime", *ARRIVAL)
    minutes = ticks.groupBy("Instrument", minute_of("AskTime").alias("minute")).agg(
        F.min(F.struct(moment.alias("moment"), "Ask")).alias("first"), F.max("Ask").alias("high"), F.min("Ask").alias("low"),
        F.max(F.struct(moment.alias("moment"), "Ask")).alias("last"), F.count("*").alias("ticks"))
    placed = minutes.select("*", F.explode(F.array(*map(F.lit, lengths))).alias("bar_minutes"))
    start = F.col("minute") - F.pmod("minute", "bar_minutes")
    bars = placed.groupBy("Instrument", "bar_minutes", start.alias("begin")).agg(
        F.min("first").alias("first"), F.max("high").alias("high"), F.min("low").alias("low"), F.max("last").alias("last"),
        F.sum("ticks").alias("tick_count"))
    return bars.select("Instrument", F.col("bar_minutes").cast("int").alias("bar_minutes"), minute_start("begin").alias("start"),
                       F.col("first.Ask").alias("open"), "high", "low", F.col("last.Ask").alias("close"), "tick_count")


def exact_price(text: str) -> Column:
    """A price whose text the price type holds without rounding, else null."""
    value = plain_decimal(text)
    finer = F.col(text).try_cast("decimal(38,18)")
    # Digits past the eighteenth decimal would round away in both.
    return F.when((value == finer) & ~F.col(text).rlike(r"\.[0-9]{18}[0-9]*[1-9]"), value)


def history_records(texts: DataFrame, column: str, source: str) -> DataFrame:
    """Good quotes among JSON ``texts``, tagged with their ``source``."""
    raw = texts.select(quote_fields(F.col(column), HISTORY_FIELDS))
    typed = raw.select("Instrument", strict_timestamp("AskTime").alias("AskTime"), exact_price("Bid").alias("Bid"),
                       exact_price("Ask").alias("Ask"), F.lit(source).alias("source"))
    return typed.where(F.col("Instrument").isin(LQX_INSTRUMENTS)).dropna()


def merged_history(records: DataFrame, sources: Sequence[str]) -> DataFrame:
    """One row per quote, identified by value, with the number of records of each source that hold it."""
    counts = [F.count_if(F.col("source") == source).alias(f"{source}_records") for source in sources]
    return records.groupBy(*HISTORY_FIELDS).agg(*counts)
