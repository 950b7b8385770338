"""Moving averages of the ask price per instrument.

Every average here is computed from *minute panes*: ticks are first reduced
to ``(Instrument, minute, ask_sum, ask_n)`` with a partial (map-side)
aggregation keyed on instrument **and** minute, so a hot instrument is
spread over many shuffle keys.  A pane table has at most one row per
instrument and minute whatever the tick volume, and every window below runs
over panes, never over raw ticks.  This replaces the N-fold ``Expand`` that
``F.window`` with a slide would apply to every tick; the values are the same
because every tick weighs the same.

Sums stay exact decimals; averages are returned as doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickweave.functions import minute_of, minute_start


def mean_double(total, count) -> Column:
    """Exact decimal sum / count, rounded once to double."""
    t = F.col(total) if isinstance(total, str) else total
    n = F.col(count) if isinstance(count, str) else count
    return (t.cast("decimal(26,8)") / n.cast("decimal(11,0)")).cast("double")


def minute_panes(ticks: DataFrame, extra_keys: Sequence[str] = (), last_arrival: bool = False) -> DataFrame:
    """``(Instrument, minute, *extra_keys, ask_sum, ask_n)`` per observed minute.

    ``minute`` is whole UTC minutes since the epoch.  With ``last_arrival``
    the pane also carries the greatest ``enqueuedTime`` of its ticks.
    """
    aggs = [F.sum("Ask").alias("ask_sum"), F.count("Ask").alias("ask_n")]
    if last_arrival:
        aggs.append(F.max("enqueuedTime").alias("arrived"))
    return ticks.groupBy("Instrument", minute_of("AskTime").alias("minute"), *extra_keys).agg(*aggs)


def tumbling_average(ticks: DataFrame) -> DataFrame:
    """Mean ask per instrument and one-minute window ``[start, start + 1 min)``."""
    return tumbling_from_panes(minute_panes(ticks))


def tumbling_from_panes(p: DataFrame) -> DataFrame:
    return p.select(
        "Instrument",
        minute_start(F.col("minute")).alias("start"),
        minute_start(F.col("minute") + 1).alias("end"),
        mean_double("ask_sum", "ask_n").alias("ask_avg"),
        F.col("ask_n").alias("tick_count"),
    )


def sliding_average(ticks: DataFrame, span: int) -> DataFrame:
    """Mean ask over ``[start, start + span min)`` for every minute ``start``
    whose window holds a tick; windows slide by one minute.

    Each pane is copied into the ``span`` windows that contain it and the
    copies are summed per window.  The copy factor applies to panes (one per
    instrument-minute), not to ticks.
    """
    return sliding_from_panes(minute_panes(ticks), span)


def sliding_from_panes(p: DataFrame, span: int) -> DataFrame:
    starts = p.select(
        "Instrument",
        F.explode(F.sequence(F.col("minute") - (span - 1), F.col("minute"))).alias("start_minute"),
        "ask_sum", "ask_n",
    )
    w = starts.groupBy("Instrument", "start_minute").agg(F.sum("ask_sum").alias("s"), F.sum("ask_n").alias("n"))
    return w.select(
        "Instrument",
        minute_start(F.col("start_minute")).alias("start"),
        minute_start(F.col("start_minute") + span).alias("end"),
        mean_double("s", "n").alias("ask_avg"),
        F.col("n").alias("tick_count"),
    )


def trailing_sums(panes: DataFrame, spans: dict[str, int], partition: Sequence[str] = ("Instrument",),
                  position: bool = False) -> DataFrame:
    """Add ``<name>_sum`` and ``<name>_n`` for each trailing span.

    The window for minute ``m`` and span ``N`` is ``[m + 1 - N, m + 1)``: a
    range frame over minute numbers, so minutes without ticks count as gaps.
    With ``position`` also add the 1-based rank of the minute in its
    partition; all columns come from one window pass.
    """
    order = Window.partitionBy(*partition).orderBy("minute")
    cols = [F.row_number().over(order).alias("position")] if position else []
    for name, span in spans.items():
        frame = order.rangeBetween(-(span - 1), 0)
        cols += [F.sum("ask_sum").over(frame).alias(f"{name}_sum"), F.sum("ask_n").over(frame).alias(f"{name}_n")]
    return panes.select("*", *cols)


def multi_span_averages(ticks: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Average at each observed minute over several trailing spans at once.

    One window pass computes every span; the rows are then unpivoted to one
    row per ``(Instrument, end, span)``.
    """
    named = {f"s{n}": n for n in spans}
    sums = trailing_sums(minute_panes(ticks), named)
    per_span = F.explode(F.array(*[
        F.struct(F.lit(n).cast("int").alias("span"), F.col(f"s{n}_sum").alias("s"), F.col(f"s{n}_n").alias("n"))
        for n in spans
    ]))
    out = sums.select("Instrument", "minute", per_span.alias("x"))
    return out.select(
        "Instrument",
        minute_start(F.col("minute") + 1).alias("end"),
        F.col("x.span").alias("span"),
        mean_double("x.s", "x.n").alias("ask_avg"),
        F.col("x.n").alias("tick_count"),
    )


def warm_up(ticks: DataFrame, span: int) -> DataFrame:
    """Count each instrument's sliding windows of ``span`` minutes holding a
    tick, and flag instruments past the warm-up gate (count > span).

    Windows containing observed minutes ``m1 < m2 < ...`` number
    ``span + sum(min(m_i - m_{i-1}, span))``: computed from gaps between
    panes, without enumerating windows.
    """
    p = minute_panes(ticks).select("Instrument", "minute")
    gap = F.col("minute") - F.lag("minute").over(Window.partitionBy("Instrument").orderBy("minute"))
    g = p.select("Instrument", F.when(gap.isNotNull(), F.least(gap, F.lit(span))).alias("step"))
    counts = g.groupBy("Instrument").agg((F.lit(span) + F.coalesce(F.sum("step"), F.lit(0))).cast("bigint").alias("window_count"))
    return counts.select("Instrument", "window_count", (F.col("window_count") > span).alias("warmed"))


def current_average(ticks: DataFrame, span: int) -> DataFrame:
    """The ``span``-minute window ending after each instrument's newest minute
    ``m``, i.e. ``[m + 1 - span, m + 1)``, for instruments whose ticks fall in
    at least two distinct minutes (the warm-up gate).  Late ticks count by
    AskTime.
    """
    return current_from_panes(minute_panes(ticks), span)


def current_from_panes(p: DataFrame, span: int) -> DataFrame:
    whole = Window.partitionBy("Instrument")
    p = p.select("*", F.max("minute").over(whole).alias("newest"), F.count("*").over(whole).alias("minutes"))
    recent = p.where((F.col("minutes") >= 2) & (F.col("minute") > F.col("newest") - span))
    agg = recent.groupBy("Instrument", "newest").agg(F.sum("ask_sum").alias("s"), F.sum("ask_n").alias("n"))
    return agg.select(
        "Instrument",
        minute_start(F.col("newest") + 1 - span).alias("start"),
        minute_start(F.col("newest") + 1).alias("end"),
        mean_double("s", "n").alias("ask_avg"),
    )
