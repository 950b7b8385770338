import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, quote_body
from tickweave.operators import averages, quotes
from tickweave.operators.averages import minute_panes

# Twenty quotes of one instrument, two per minute: the crossover example
# with slow 3 and fast 2 (minute -> asks).
FIXTURE_ASKS = {
    "06:26": ("1.200", "1.200"), "06:27": ("1.200", "1.200"), "06:28": ("1.210", "1.215"),
    "06:29": ("1.215", "1.215"), "06:30": ("1.215", "1.215"), "06:31": ("1.215", "1.215"),
    "06:32": ("1.205", "1.205"), "06:33": ("1.205", "1.205"), "06:34": ("1.205", "1.205"),
    "06:35": ("1.230", "1.230"),
}
INSTRUMENT = "EURUSD.FXCM"


def fixture_ticks(spark):
    bodies = []
    for i, (minute, asks) in enumerate(FIXTURE_ASKS.items()):
        seconds = ("43", "47") if i == 0 else ("21", "47")
        for s, ask in zip(seconds, asks):
            bodies.append(quote_body(INSTRUMENT, f"2021-04-29 {minute}:{s}", float(ask)))
    return quotes.valid_ticks(envelopes(spark, bodies), [INSTRUMENT])


def hhmm(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%H:%M")


def random_ticks(spark, seed=7, n=600):
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 11, 50, tzinfo=dt.timezone.utc)
    bodies = []
    for _ in range(n):
        inst = rng.choice(["EURUSD.LQX", "USDJPY.LQX", "GBPUSD.LQX"])
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        bodies.append(quote_body(inst, t.strftime("%Y-%m-%d %H:%M:%S"), f"{rng.uniform(1, 2):.5f}"))
    return quotes.valid_ticks(envelopes(spark, bodies))


def test_sliding_average_equals_window_function(spark):
    ticks = random_ticks(spark)
    ours = averages.sliding_average(ticks, 15)
    spark_windows = ticks.groupBy("Instrument", F.window("AskTime", "15 minutes", "1 minute")).agg(
        F.avg(F.col("Ask").cast("double")).alias("ask_avg"), F.count("*").alias("tick_count")
    ).select("Instrument", "window.start", "window.end", "ask_avg", "tick_count")
    a = {(r.Instrument, r.start, r.end): (r.ask_avg, r.tick_count) for r in ours.collect()}
    b = {(r.Instrument, r.start, r.end): (r.ask_avg, r.tick_count) for r in spark_windows.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k][1] == b[k][1] and abs(a[k][0] - b[k][0]) < 1e-12


def test_warm_up_and_current_average(spark):
    bodies = [quote_body("EURUSD.LQX", "2026-03-02 09:00:10", "10"),
              quote_body("USDJPY.LQX", "2026-03-02 09:00:10", "10"),
              quote_body("EURUSD.LQX", "2026-03-02 09:20:10", "20"),
              quote_body("EURUSD.LQX", "2026-03-02 09:21:10", "30")]
    ticks = quotes.valid_ticks(envelopes(spark, bodies))
    warm = {r.Instrument: (r.window_count, r.warmed) for r in averages.warm_up(ticks, 15).collect()}
    assert warm == {"EURUSD.LQX": (31, True), "USDJPY.LQX": (15, False)}
    cur = averages.current_average(ticks, 15).collect()
    assert len(cur) == 1 and cur[0].ask_avg == 25.0
    assert hhmm(cur[0].start) == "09:07" and hhmm(cur[0].end) == "09:22"


def test_multi_span_includes_first_minute(spark):
    bodies = [quote_body("EURUSD.LQX", "2026-03-02 09:00:00", "1"), quote_body("EURUSD.LQX", "2026-03-02 09:04:59", "3")]
    got = {(hhmm(r.end), r.span): (r.ask_avg, r.tick_count)
           for r in averages.multi_span_averages(quotes.valid_ticks(envelopes(spark, bodies)), [1, 5]).collect()}
    assert got == {("09:01", 1): (1.0, 1), ("09:01", 5): (1.0, 1), ("09:05", 1): (3.0, 1), ("09:05", 5): (2.0, 2)}


def test_hot_instrument_is_pre_aggregated_per_minute(spark):
    # One instrument carries most ticks; the plan must combine map-side and
    # shuffle on (instrument, minute), so that instrument spreads over many keys.
    bodies = [quote_body("EURUSD.LQX" if i % 3 else "USDJPY.LQX",
                         f"2026-03-02 10:{i % 60:02d}:{i % 50:02d}", "1.1") for i in range(600)]
    panes = minute_panes(quotes.valid_ticks(envelopes(spark, bodies)))
    panes.createOrReplaceTempView("hot_panes")
    plan = spark.sql("EXPLAIN SELECT * FROM hot_panes").first()[0]
    partial = plan.index("partial_sum")
    exchange = plan.index("Exchange hashpartitioning(Instrument")
    assert exchange < partial  # printed top-down: the exchange sits above the partial aggregate
    assert plan.count("json_tuple") == 1
    key_line = plan[exchange:plan.index("\n", exchange)]
    assert key_line.count(",") >= 2  # instrument and minute


def test_job_without_a_crossover_stores_no_decisions(spark, tmp_path):
    from tests.helpers import envelopes, quote_body
    from tickweave.plans.signal_queries import run_crossover_job
    flat = envelopes(spark, [quote_body("EURUSD.LQX", f"2026-03-02 09:{m:02d}:00", "1.10000") for m in range(30)])
    stored = run_crossover_job(spark, flat, "desk", 6, 3, "EURUSD.LQX", str(tmp_path / "averages"),
                               str(tmp_path / "decisions"))
    assert stored.count() == 0
