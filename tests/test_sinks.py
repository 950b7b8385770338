import datetime as dt

from pyspark.sql import functions as F

from tickweave.plans.archive_queries import backfill_quotes
from tickweave.sinks import current_version, merge_versioned, publish, shared_folder, write_batch


def t(h, m):
    return dt.datetime(2026, 3, 2, h, m, tzinfo=dt.timezone.utc)


def test_merge_keeps_newest_and_is_idempotent(spark):
    table = shared_folder(spark, "test_latest")
    schema = "Instrument string, AskTime timestamp, Ask string"
    first = spark.createDataFrame([("A", t(10, 0), "1.0"), ("B", t(10, 5), "2.0")], schema)
    merge_versioned(spark, table, first, ["Instrument"], [F.col("AskTime")])
    older = spark.createDataFrame([("A", t(9, 0), "0.5"), ("B", t(11, 0), "2.5")], schema)
    merged = merge_versioned(spark, table, older, ["Instrument"], [F.col("AskTime")])
    assert sorted((r.Instrument, r.Ask) for r in merged.collect()) == [("A", "1.0"), ("B", "2.5")]
    again = merge_versioned(spark, table, older, ["Instrument"], [F.col("AskTime")])
    assert sorted(again.collect()) == sorted(merged.collect())
    _, version = current_version(spark, table)
    assert version == 3


def test_write_batch_replaces_only_its_partition(spark):
    table = shared_folder(spark, "test_batches")
    rows = spark.createDataFrame([(1,), (2,)], "x int")
    write_batch(rows, table, 0)
    write_batch(rows, table, 1)
    write_batch(rows, table, 1)  # a replayed batch
    counts = {r.batch_id: r["count"] for r in spark.read.parquet(table).groupBy("batch_id").count().collect()}
    assert counts == {0: 2, 1: 2}


def test_publish_counts_messages(spark):
    topic = shared_folder(spark, "test_topic_out")
    msgs = spark.createDataFrame([('{"a":1}',), ("null",)], "message string")
    assert publish(msgs, "message", "text", topic) == (2, False)
    assert sorted(r.value for r in spark.read.text(topic).collect()) == sorted(['{"a":1}', "null"])


def test_backfill_adds_nothing_on_rerun(spark):
    table = shared_folder(spark, "test_backfill")
    rows = spark.createDataFrame([("f1", 0, "EURUSD.LQX"), ("f1", 1, ""), ("f2", 0, None)],
                                 "file_name string, pos int, Instrument string")
    backfill_quotes(spark, rows, table, new_table=True)
    backfill_quotes(spark, rows, table)
    back = spark.read.parquet(table).select("file_name", "pos", "Instrument")
    assert sorted(back.collect(), key=str) == sorted(rows.collect(), key=str)


def test_heavy_partition_value_is_split_over_many_tasks(spark, tmp_path):
    from tickweave.sinks import write_partitioned
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(setting, "64k")
    try:
        rows = spark.range(0, 400_000, 1, 16).selectExpr("id", "uuid() AS note", "'ok' AS status")
        write_partitioned(rows, str(tmp_path / "out"), ["status"])
    finally:
        spark.conf.unset(setting)
    assert len(list((tmp_path / "out" / "status=ok").glob("part-*.parquet"))) > 8


def test_merging_nothing_gives_an_empty_table(spark, tmp_path):
    none = spark.createDataFrame([], "k string, v int")
    assert merge_versioned(spark, str(tmp_path / "t"), none, ["k"], [F.col("v")]).collect() == []
