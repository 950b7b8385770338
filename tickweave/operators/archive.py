"""Archive elements as quote records: backfill rows, ticks and replay order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from tickweave.functions import strict_timestamp, plain_decimal, is_json_object
from tickweave.operators.quotes import allow_list, quote_fields
from tickweave.schemas import QUOTE_FIELDS, PRICE_TYPE, LQX_INSTRUMENTS


def archive_quotes(elements: DataFrame) -> DataFrame:
    """``file_name, pos`` and the 18 quote fields of each object element."""
    objects = elements.where(is_json_object(F.col("element")))
    return objects.select("file_name", "pos", quote_fields(F.col("element"), QUOTE_FIELDS))


def archive_ticks(elements: DataFrame, instruments: str | Iterable[str] = LQX_INSTRUMENTS) -> DataFrame:
    """Usable ticks ``(Instrument, AskTime, Ask)`` from archive elements."""
    names = allow_list(instruments)
    raw = elements.select(quote_fields(F.col("element"), ["Instrument", "AskTime", "Ask"]))
    typed = raw.select("Instrument", strict_timestamp("AskTime").alias("AskTime"),
                       plain_decimal("Ask", PRICE_TYPE).alias("Ask"))
    return typed.where(F.col("Instrument").isin(names) & F.col("AskTime").isNotNull() & F.col("Ask").isNotNull())


def replay_messages(elements: DataFrame, limit: int | None = None) -> DataFrame:
    """Elements as keyless messages ``(file_name, pos, message)`` in file order.

    JSON null elements are published as the text 'null'.  With ``limit`` only
    the first ``limit`` messages in (file_name, pos) order are kept; Spark
    plans that as a distributed top-k (each task keeps ``limit`` rows).
    """
    msgs = elements.select("file_name", "pos", F.coalesce("element", F.lit("null")).alias("message"))
    ordered = msgs.orderBy("file_name", "pos")
    return ordered.limit(limit) if limit is not None else ordered
