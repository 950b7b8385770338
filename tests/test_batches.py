import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import ts
from tickweave.operators.ordering import with_global_rank, running_max_before

# Gaps and lateness: one instrument, slow 3, fast 2; each entry is
# (batch, AskTime, Ask).
LATENESS_TICKS = [
    (0, "2026-03-02 09:00:10", 10), (1, "2026-03-02 09:01:10", 20), (2, "2026-03-02 09:01:40", 40),
    (3, "2026-03-02 09:02:10", 6), (3, "2026-03-02 09:04:10", 50), (4, "2026-03-02 09:05:10", 1),
    (5, "2026-03-02 09:00:50", 999), (6, "2026-03-02 09:30:00", 1),
]


def lateness_ticks(spark):
    rows = [("EURUSD.LQX", ts(t), b, str(a), "0", i) for i, (b, t, a) in enumerate(LATENESS_TICKS)]
    df = spark.createDataFrame(rows, "Instrument string, AskTime timestamp, batch_id bigint, Ask string, "
                                     "partition string, sequenceNumber bigint")
    return df.withColumn("Ask", F.col("Ask").cast("decimal(18,8)"))


def test_global_rank_is_dense_and_ordered(spark):
    rows = [(i % 7, (i * 37) % 101) for i in range(500)] + [(3, 5)] * 4
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    ranked = with_global_rank(df, ["a", "b"], "r").orderBy("r").collect()
    assert [r.r for r in ranked] == list(range(len(rows)))
    assert [(r.a, r.b) for r in ranked] == sorted(rows)


def test_running_max_before_across_blocks(spark):
    values = [(i, (i * 7919) % 1000) for i in range(300)]
    df = spark.createDataFrame(values, "k long, v long")
    got = dict((r.k, r.m) for r in running_max_before(df, "k", "v", "m", block=16).collect())
    best = None
    for k, v in values:
        assert got[k] == best
        best = v if best is None else max(best, v)


def test_global_rank_splits_a_hot_group_of_copies(spark):
    # A third of the rows are identical copies of one event.
    rows = [(1, "0", 5)] * 600 + [(i, str(i % 3), i) for i in range(1200)]
    df = spark.createDataFrame(rows, "a long, p string, s long").repartition(4)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")  # keep the 8 range partitions visible on this tiny input
    try:
        ranked = with_global_rank(df, ["a", "p", "s"], "r")
        assert sorted(r.r for r in ranked.collect()) == list(range(len(rows)))
        per_part = ranked.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    finally:
        spark.conf.unset(key)
    assert max(r["count"] for r in per_part) < 600
