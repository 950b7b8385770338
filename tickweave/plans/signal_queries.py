"""Queries computing averages, pairs, regimes and crossover decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickweave.operators import averages, batches, quotes, records, runs, signals
from tickweave.operators.averages import minute_panes
from tickweave.operators.ordering import checkpointed
from tickweave.plans.quote_queries import messages
from tickweave.schemas import LQX_INSTRUMENTS
from tickweave.sinks import shared_folder, write_batch
from tickweave.sources import read_table

SLOW, FAST = 60, 15
SLIDE_SPAN = 15
SPANS = (1, 5, 15, 60)
USER = "desk_alpha"
SINGLE_INSTRUMENT = "EURUSD.LQX"
BATCH_SIZE = 500
WATERMARK_DELAY_MINUTES = 10


def ticks(spark: SparkSession, folder: str, instruments=LQX_INSTRUMENTS, keep=(), text_fields=()) -> DataFrame:
    """Usable ticks of the given instruments."""
    return quotes.valid_ticks(messages(spark, folder), instruments, keep, text_fields)


def tumbling_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ask per instrument and UTC minute."""
    return averages.tumbling_average(ticks(spark, folder))


def sliding_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean ask per instrument over 15-minute windows sliding by one minute."""
    return averages.sliding_average(ticks(spark, folder), SLIDE_SPAN)


def multi_span_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average at each observed minute over spans of 1, 5, 15 and 60 minutes."""
    return averages.multi_span_averages(ticks(spark, folder), SPANS)


def warm_up_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window count per instrument and whether it passed the warm-up gate."""
    return averages.warm_up(ticks(spark, folder), SLIDE_SPAN)


def current_average(spark: SparkSession, folder: str) -> DataFrame:
    """Current 15-minute average of each warmed-up instrument."""
    return averages.current_average(ticks(spark, folder), SLIDE_SPAN)


def current_average_single(spark: SparkSession, folder: str) -> DataFrame:
    """Current 15-minute average of one configured instrument."""
    return averages.current_average(ticks(spark, folder, [SINGLE_INSTRUMENT]), SLIDE_SPAN) \
        .select("start", "end", "ask_avg")


def average_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Slow (60) and fast (15) averages at every observed minute after warm-up."""
    return signals.average_pairs(ticks(spark, folder), SLOW, FAST)


def regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Average pairs labelled with the leading average."""
    return signals.regimes(ticks(spark, folder), SLOW, FAST)


def crossover_signals(spark: SparkSession, folder: str) -> DataFrame:
    """BUY/SELL decisions where the fast average crosses the slow one."""
    return signals.crossover_signals(ticks(spark, folder), SLOW, FAST)


def end_date_text(spark: SparkSession, folder: str) -> DataFrame:
    """Window ends with their stored 12-hour text."""
    return records.end_date_text(minute_panes(ticks(spark, folder)))


def average_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every average pair in the stored record layout."""
    pairs = signals.pane_pairs(minute_panes(ticks(spark, folder)), SLOW, FAST)
    return records.average_records(pairs, SLOW, FAST, USER)


def decision_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every decision in the stored record layout."""
    decided = signals.decisions_from_pairs(signals.pane_pairs(minute_panes(ticks(spark, folder)), SLOW, FAST))
    return records.decision_records(decided, SLOW, FAST, USER)


def run_crossover_job(spark: SparkSession, quote_messages: DataFrame, user: str, slow: int, fast: int,
                      instruments: str, averages_path: str, decisions_path: str, batch_id: int = 0) -> DataFrame:
    """The whole crossover job for one configuration.

    Parses every message into the 18 quote fields, keeps usable ticks of the
    allow-list, pairs the averages, decides, and writes every
    pair to the averages store and every decision to the decisions store.
    Both writes replace only their own ``batch_id`` partition, so a retried
    run adds no rows.  Returns the stored decisions.
    """
    parsed = quotes.parse_quotes(quote_messages, keep=())
    t = quotes.ticks_from_fields(parsed, instruments)
    decided = signals.decisions_from_pairs(signals.pane_pairs(minute_panes(t), slow, fast))
    decided = decided.select("Instrument", "minute", "slow_sum", "slow_n", "fast_sum", "fast_n", "decision")
    typed = signals.pair_columns(decided, extra=("decision",)).select(
        "Instrument", "end", "slow_avg", "fast_avg",
        F.lit(str(slow)).alias("slow_window_span"), F.lit(str(fast)).alias("fast_window_span"),
        F.lit(user).alias("userID"), "decision")
    # Both stores are written from one small table, so messages are parsed once.
    typed = checkpointed(typed)
    write_batch(typed.drop("decision"), averages_path, batch_id)
    write_batch(typed.where(F.col("decision").isNotNull()), decisions_path, batch_id)
    stored = spark.read.schema(typed.schema.add("batch_id", "long")).parquet(decisions_path)
    return stored.where(F.col("batch_id") == batch_id).drop("batch_id")


def check_arguments(spark: SparkSession) -> None:
    """Raise ``ValueError`` if the crossover job's arguments break a rule for runs."""
    config = spark.createDataFrame(
        [(0, "test", USER, str(SLOW), str(FAST), ",".join(LQX_INSTRUMENTS))],
        "run_id bigint, env string, user_id string, slow_span string, fast_span string, instruments string")
    verdict = runs.validate_runs(config).first()
    if not verdict.valid:
        raise ValueError(f"invalid crossover arguments: {verdict.reason}")


def crossover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated run of env 'test', user desk_alpha, slow 60, fast 15, all 24 instruments."""
    check_arguments(spark)
    out = shared_folder(spark, "crossover_job")
    return run_crossover_job(spark, messages(spark, folder), USER, SLOW, FAST, ",".join(LQX_INSTRUMENTS),
                             f"{out}/averages", f"{out}/decisions")


def run_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each configured run's validity and the first rule it fails."""
    return runs.validate_runs(read_table(spark, folder, "signal_runs"))


def multi_run_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions for every runnable configured run over the same quotes.

    Ticks are parsed and reduced to panes once; each run's panes come from
    an equi-join with its (run_id, Instrument) list, which is bounded by the
    run configuration and broadcast.  Per-run spans travel as columns, so
    one plan serves every run, partitioned by run and instrument.
    """
    plan = runs.runnable_runs(read_table(spark, folder, "signal_runs"))
    any_instrument = quotes.valid_ticks(messages(spark, folder), instruments=None)
    panes = minute_panes(any_instrument)
    run_panes = panes.join(F.broadcast(plan), "Instrument")
    pairs = signals.variable_span_pairs(run_panes, keys=("run_id", "Instrument"))
    decided = signals.decisions_from_pairs(pairs, partition=("run_id",)).where(F.col("decision").isNotNull())
    users = F.broadcast(plan.select("run_id", "userID").distinct())
    return signals.pair_columns(decided.join(users, "run_id"), "run_id", "userID", extra=("decision",))


def batched_ticks(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    """Usable ticks with the micro-batch (of 500 events by arrival) that carries them.

    Every message takes its place in a batch, usable or not, so the arrival
    order is ranked over all messages.  Ranking reads its input twice, so the
    small typed columns are written first and bodies are parsed once.
    """
    envelope = ("enqueuedTime", "partition", "sequenceNumber")
    fields = quotes.tick_fields(messages(spark, folder), LQX_INSTRUMENTS, keep=envelope)
    staged = batches.with_batch_id(checkpointed(fields), BATCH_SIZE)
    return staged.where("usable").select("Instrument", "AskTime", "Ask", "batch_id", "arrival", *keep)


def late_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks a watermarked stream (500 events per batch, 10-minute delay) drops as late."""
    t = batched_ticks(spark, folder, keep=("partition", "sequenceNumber"))
    late = batches.late_ticks(t, WATERMARK_DELAY_MINUTES)
    return late.select("partition", "sequenceNumber", "Instrument", "AskTime", "batch_id", "watermark")


def first_seen_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Averages frozen at the micro-batch that first reaches each newest minute."""
    pairs = batches.first_seen_pairs(batched_ticks(spark, folder), SLOW, FAST)
    return signals.pair_columns(pairs, extra=("batch_id",))


def first_seen_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions over the first-seen averages."""
    pairs = batches.first_seen_pairs(batched_ticks(spark, folder), SLOW, FAST)
    decided = signals.decisions_from_pairs(pairs).where(F.col("decision").isNotNull())
    return signals.pair_columns(decided, extra=("decision", "batch_id"))


def in_order_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Average pairs marked by whether they arrive after a newer pair of the instrument."""
    return signals.in_order_pairs(ticks(spark, folder, keep=("enqueuedTime",)), SLOW, FAST)


def watermarked_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions over the ticks a watermarked stream keeps (batch evaluation)."""
    kept = batches.kept_ticks(batched_ticks(spark, folder), WATERMARK_DELAY_MINUTES)
    return signals.crossover_signals(kept, SLOW, FAST)
