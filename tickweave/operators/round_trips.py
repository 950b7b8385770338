"""Round trips through three currencies that end with more money than they began with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tickweave.functions import minute_of, minute_start, plain_decimal
from tickweave.operators.history import ARRIVAL


def exchange_steps(instruments: Sequence[str]) -> dict[tuple[str, str], Column]:
    """What one unit of a currency becomes in another, by (from, to), given a ``quotes`` map by instrument.

    The first three letters of an instrument are sold at the bid for the next
    three, and bought back at the ask.
    """
    steps = {}
    for name in instruments:
        quote = F.col("quotes")[name]
        steps[name[:3], name[3:6]] = quote["Bid"].cast("double")
        steps[name[3:6], name[:3]] = 1 / quote["Ask"].cast("double")
    return steps


def profitable_round_trips(ticks: DataFrame, instruments: Sequence[str]) -> DataFrame:
    """``(minute, first_currency, second_currency, third_currency, end_amount)`` where one unit becomes more than one.

    All three rates are the last quotes of the same minute; without one of
    them there is no trip.  A trip is named from its alphabetically first
    currency, and its opposite direction is another trip.  ``ticks`` carry
    their arrival and the Bid as ``Bid_text``; quotes without a positive Bid
    and Ask are left out.  A minute has at most one quote per instrument, so
    what meets in one row is bounded by the list of ``instruments``.
    """
    quoted = ticks.withColumn("Bid", plain_decimal("Bid_text")).where("Bid > 0 and Ask > 0")
    last = quoted.groupBy("Instrument", minute_of("AskTime").alias("minute")).agg(
        F.max_by(F.struct("Bid", "Ask"), F.struct("AskTime", *ARRIVAL)).alias("quote"))
    minutes = last.groupBy("minute").agg(F.map_from_entries(F.collect_list(F.struct("Instrument", "quote"))).alias("quotes"))
    steps = exchange_steps(instruments)
    trips = [F.struct(F.lit(first).alias("first_currency"), F.lit(second).alias("second_currency"),
                      F.lit(third).alias("third_currency"),
                      (steps[first, second] * steps[second, third] * steps[third, first]).alias("end_amount"))
             for first, second in sorted(steps) for third in sorted({currency for currency, _ in steps})
             if first < min(second, third) and (second, third) in steps and (third, first) in steps]
    return (minutes.select(minute_start(F.col("minute")).alias("minute"), F.inline(F.array(*trips)))
            .where("end_amount > 1"))
