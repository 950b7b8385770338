"""Stored record layouts for averages and decisions.

Records are all text: the window end written on a 12-hour clock without
marker, averages as plain decimal text, both spans and the user id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickweave.functions import clock12_text, average_text, minute_start


def end_date_text(panes: DataFrame) -> DataFrame:
    """Instrument, ``end`` (minute + 1) and its stored 12-hour text."""
    end = minute_start(F.col("minute") + 1)
    return panes.select("Instrument", end.alias("end"), clock12_text(end).alias("end_date"))


def average_records(pairs: DataFrame, slow: int, fast: int, user: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pair sums (``pane_pairs`` output) as stored average records."""
    end = minute_start(F.col("minute") + 1)
    return pairs.select(
        "Instrument",
        clock12_text(end).alias("end_date"),
        average_text("slow_sum", "slow_n").alias("slow_avg"),
        average_text("fast_sum", "fast_n").alias("fast_avg"),
        F.lit(str(slow)).alias("slow_window_span"),
        F.lit(str(fast)).alias("fast_window_span"),
        F.lit(user).alias("userID"),
        *extra,
    )


def decision_records(decided: DataFrame, slow: int, fast: int, user: str) -> DataFrame:
    """Decided pairs (``decision`` not null) as stored decision records."""
    return average_records(decided.where(F.col("decision").isNotNull()), slow, fast, user, extra=("decision",))
