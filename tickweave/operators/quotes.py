"""Quote messages: decode, parse, validate, de-duplicate and type.

A quote message is a broker envelope whose ``body`` holds one JSON object
with the 18 quote fields.  Parsing never drops a message: broken bodies
become all-null rows, as the ingest path requires.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tickweave.functions import (
    decode_utf8, strict_timestamp, plain_decimal, plain_integer,
    decimal_number_text, is_json_object, single_json,
)
from tickweave.schemas import (
    QUOTE_FIELDS, TICK_FIELDS, PRICE_TYPE, QUOTE_TIME_FIELDS,
    QUOTE_DECIMAL_FIELDS, QUOTE_INTEGER_FIELDS, LQX_INSTRUMENTS,
)

ENVELOPE_KEYS = ["partition", "sequenceNumber"]


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Envelope with the body decoded as UTF-8 text (bad bytes replaced)."""
    return messages.select(decode_utf8("body").alias("body"), "partition", "enqueuedTime")


def quote_fields(text, fields: Sequence[str] = QUOTE_FIELDS) -> Column:
    """Generator column extracting ``fields`` from JSON object text in one pass.

    Keys match exactly (case counts); a missing key or JSON null gives null;
    a JSON string gives its text, a bare number its number text; extra keys
    are ignored; a null, empty, broken or non-object text gives all nulls,
    and so does an object that other text follows.
    ``json_tuple`` is a generator, so filters on its outputs stay above it
    and each body is parsed once.
    """
    return F.json_tuple(single_json(text), *fields).alias(*fields)


def body_texts(messages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns and ``body_text``, decoded once however often later expressions use it."""
    return messages.select(*keep, decode_utf8("body").alias("body_text"))


def parse_quotes(messages: DataFrame, keep: Sequence[str] = ("partition", "sequenceNumber", "enqueuedTime"),
                 fields: Sequence[str] = QUOTE_FIELDS) -> DataFrame:
    """One row per message: ``keep`` envelope columns, then the quote fields as text.

    Malformed bodies are kept as all-null rows; nothing is trimmed or re-cased.
    """
    return body_texts(messages, keep).select(*keep, quote_fields("body_text", fields))


def filter_instruments(quotes: DataFrame, instruments: str | Iterable[str] | None) -> DataFrame:
    """Keep quotes whose Instrument equals an allow-list item exactly.

    A string allow-list is split on commas with items kept as typed (case
    and blanks count); empty items and null instruments never match.
    """
    names = allow_list(instruments)
    return quotes.where(F.col("Instrument").isin(names))


def allow_list(instruments: str | Iterable[str] | None) -> list[str]:
    if instruments is None:
        return []
    items = instruments.split(",") if isinstance(instruments, str) else list(instruments)
    return [i for i in items if i != ""]


def tick_fields(messages: DataFrame, instruments: str | Iterable[str] | None = LQX_INSTRUMENTS,
                keep: Sequence[str] = (), text_fields: Sequence[str] = ()) -> DataFrame:
    """Every message as ``(Instrument, AskTime, Ask, *keep, usable)``.

    ``usable`` is true when the body is a JSON object whose Instrument is in
    the allow-list (exact text; ``None`` accepts any instrument), whose
    AskTime is a real 'yyyy-MM-dd HH:mm:ss' UTC time and whose Ask is a
    decimal number.  Only the needed fields are parsed; each of
    ``text_fields`` is also returned as ``<field>_text``, unchanged.
    """
    extra = [f for f in text_fields if f not in TICK_FIELDS]
    raw = body_texts(messages, keep).select(*keep, quote_fields("body_text", [*TICK_FIELDS, *extra]))
    typed = raw.select(
        *keep,
        "Instrument",
        strict_timestamp("AskTime").alias("AskTime"),
        plain_decimal("Ask", PRICE_TYPE).alias("Ask"),
        *[F.col(f).alias(f"{f}_text") for f in text_fields],
    )
    known = F.col("Instrument").isNotNull() if instruments is None else F.col("Instrument").isin(allow_list(instruments))
    usable = F.coalesce(known & F.col("AskTime").isNotNull() & F.col("Ask").isNotNull(), F.lit(False))
    return typed.select("Instrument", "AskTime", "Ask", *keep, *[f"{f}_text" for f in text_fields],
                        usable.alias("usable"))


def valid_ticks(messages: DataFrame, instruments: str | Iterable[str] | None = LQX_INSTRUMENTS,
                keep: Sequence[str] = (), text_fields: Sequence[str] = ()) -> DataFrame:
    """Typed price series ``(Instrument, AskTime, Ask)`` of usable ticks.

    A tick is usable when its body is a JSON object whose Instrument is in
    the allow-list (exact text; ``None`` accepts any instrument), whose
    AskTime is a real 'yyyy-MM-dd HH:mm:ss' UTC time and whose Ask is a
    decimal number.  Copies and resends all count.
    """
    return tick_fields(messages, instruments, keep, text_fields).where("usable").drop("usable")


def ticks_from_fields(quotes: DataFrame, instruments: str | Iterable[str] | None = LQX_INSTRUMENTS,
                      keep: Sequence[str] = (), partition_col: str | None = None) -> DataFrame:
    """Usable ticks from already parsed quote rows (text fields), e.g. the
    ingested quote table, with the same rules as :func:`valid_ticks`.

    With ``partition_col`` naming the table's instrument partition column,
    the allow-list also prunes whole partitions at the scan, and only the
    three tick columns are read.
    """
    df = quotes
    if partition_col is not None and instruments is not None:
        df = df.where(F.col(partition_col).isin(allow_list(instruments)))
    typed = df.select(*keep, "Instrument", strict_timestamp("AskTime").alias("AskTime"),
                      plain_decimal("Ask", PRICE_TYPE).alias("Ask"))
    known = F.col("Instrument").isNotNull() if instruments is None else F.col("Instrument").isin(allow_list(instruments))
    usable = known & F.col("AskTime").isNotNull() & F.col("Ask").isNotNull()
    return typed.where(usable).select("Instrument", "AskTime", "Ask", *keep)


def typed_times(quotes: DataFrame, keep: Sequence[str] = ("partition", "sequenceNumber")) -> DataFrame:
    """The three quote time fields as UTC timestamps; bad text gives null."""
    return quotes.select(*keep, *[strict_timestamp(f).alias(f) for f in QUOTE_TIME_FIELDS])


def typed_numbers(quotes: DataFrame, keep: Sequence[str] = ("partition", "sequenceNumber")) -> DataFrame:
    """Price fields as doubles and counters as bigint; bad text gives null."""
    prices = [plain_decimal(f, T.DecimalType(38, 18)).cast("double").alias(f) for f in QUOTE_DECIMAL_FIELDS]
    counts = [plain_integer(f).alias(f) for f in QUOTE_INTEGER_FIELDS]
    return quotes.select(*keep, *prices, *counts)


def quote_status(messages: DataFrame, with_rejected: bool = False) -> DataFrame:
    """Classify each message as 'ok' or by its first defect.

    Order of checks: 'empty' (null or blank body), 'bad_json' (not a JSON
    object in valid UTF-8), 'no_instrument', 'bad_time', 'bad_price', else
    'ok'.  ``with_rejected`` adds the ``offset`` and ``body`` of messages that
    are not ok.
    """
    kept = ["partition", "sequenceNumber", "enqueuedTime", *(["offset"] if with_rejected else []), "body"]
    df = messages.select(*kept, decode_utf8("body").alias("_text"))
    df = df.select(*kept, "_text", single_json("_text").alias("_json"))
    df = df.select(*kept, "_text", "_json", F.json_tuple("_json", *TICK_FIELDS).alias(*TICK_FIELDS))
    t = F.col("_text")
    # Only an object has fields, so most bodies need no second look.
    is_object = F.col("Instrument").isNotNull() | F.json_object_keys("_json").isNotNull()
    status = (
        F.when(t.isNull() | (F.btrim(t, F.lit(" \t\r\n")) == ""), "empty")
        .when(~is_object | ~F.is_valid_utf8(F.col("body").cast("string")), "bad_json")
        .when(F.col("Instrument").isNull() | (F.col("Instrument") == ""), "no_instrument")
        .when(strict_timestamp("AskTime").isNull(), "bad_time")
        .when(~decimal_number_text("Ask"), "bad_price")
        .otherwise("ok")
    )
    df = df.withColumn("status", status)
    rejected = [F.when(F.col("status") != "ok", F.col(c)).alias(c) for c in ("offset", "body") if with_rejected]
    return df.select("partition", "sequenceNumber", "enqueuedTime", "status", *rejected)


def dedup_events(messages: DataFrame) -> DataFrame:
    """One row per broker event ``(partition, sequenceNumber)``.

    Redelivered copies are equal in every column, so any survivor is right.
    The shuffle is keyed on the event id, which spreads evenly.
    """
    return messages.dropDuplicates(ENVELOPE_KEYS)


def distinct_instruments(quotes: DataFrame) -> DataFrame:
    """Distinct non-null Instrument text, exactly as written."""
    return quotes.select("Instrument").where(F.col("Instrument").isNotNull()).distinct()


def quote_json(quotes: DataFrame, keep: Sequence[str] = ("partition", "sequenceNumber")) -> DataFrame:
    """Compact JSON object of the 18 quote fields, null fields left out."""
    return quotes.select(*keep, F.to_json(F.struct(*QUOTE_FIELDS)).alias("json"))


def object_messages(messages: DataFrame) -> DataFrame:
    """Messages whose body is a JSON object."""
    return messages.where(is_json_object(decode_utf8("body")))
