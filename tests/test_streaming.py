import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import envelopes, quote_body
from tickweave.plans import stream_queries
from tickweave.sinks import shared_folder
from tickweave.streaming.runner import DRAIN_TRIGGER, drain

# The ingest example: three quotes with every value quoted.
INGEST_QUOTES = [
    ("AUDUSD.FXCM", "2021-05-12 10:32:19", "0.78337", "0.78337"),
    ("EURUSD.FXCM", "2021-05-12 10:32:19", "1.21682", "1.21684"),
    ("AUDUSD.FXCM", "2021-05-12 10:32:20", "0.78336", "0.78337"),
]


def market(spark, n=900, seed=5, lags=(0, 0, 0, 5, 700, 1500)):
    import random
    rng = random.Random(seed)
    base = dt.datetime(2026, 3, 2, 11, 0, tzinfo=dt.timezone.utc)
    bodies, when = [], []
    for i in range(n):
        inst = rng.choice(["EURUSD.LQX", "USDJPY.LQX"])
        lag = rng.choice(lags)  # some ticks arrive late
        event = base + dt.timedelta(seconds=6 * i - lag)
        bodies.append(quote_body(inst, event.strftime("%Y-%m-%d %H:%M:%S"), f"{1 + rng.random() / 100:.5f}"))
    return envelopes(spark, bodies, step_s=6)


def test_local_strings_table(spark):
    from tickweave.operators.words import long_word_count
    from tickweave.sources.tables import local_strings
    assert long_word_count(local_strings(spark, ["test", "abc", "another long one"])).first().long_words == 2
    assert long_word_count(local_strings(spark, [])).first().long_words == 0


def test_archive_stream_processes_each_file_once(spark):
    from tickweave.streaming import archive as stream_archive
    files = spark.createDataFrame([("a.json", '[{"Ask": 1}]'), ("b.json", '[null, "x"]'), ("c.json", "[")],
                                  "file_name string, content string")
    staged = shared_folder(spark, "test_archive_stream")
    stream_archive.stage_archive_files(files, staged)
    out = shared_folder(spark, "test_archive_elements")
    for _ in range(2):
        drain(stream_archive.start_archive_scan(stream_archive.read_archive_stream(spark, staged, 1), out,
                                                out + "-cp", DRAIN_TRIGGER))
    got = sorted((r.file_name, r.pos, r.element) for r in spark.read.parquet(out).collect())
    assert got == [("a.json", 0, '{"Ask":1}'), ("b.json", 0, None), ("b.json", 1, '"x"')]


def test_a_restarted_ingest_takes_its_backlog_at_once(spark, monkeypatch):
    folder, sizes = shared_folder(spark, "test_backlog_tables"), []
    market(spark, 400).write.parquet(f"{folder}/quote_messages.parquet")
    monkeypatch.setattr(stream_queries, "BATCH_SIZE", 4)
    monkeypatch.setattr(stream_queries, "drain",
                        lambda query: sizes.extend(p["numInputRows"] for p in drain(query).recentProgress))
    assert stream_queries.quote_ingest_restart(spark, folder).distinct().count() == 400
    assert max(sizes) > 4


def test_archive_files_are_scanned_many_at_a_time(spark):
    from tickweave.streaming import archive as stream_archive
    staged, out = shared_folder(spark, "test_many_files"), shared_folder(spark, "test_many_elements")
    stream_archive.stage_archive_files(spark.range(9).select(F.lit("[1]").alias("content"), F.col("id").alias("file_name")), staged)
    query = drain(stream_archive.start_archive_scan(stream_archive.read_archive_stream(spark, staged), out, out + "-cp",
                                                    DRAIN_TRIGGER))
    assert max(p["numInputRows"] for p in query.recentProgress) == 9 == spark.read.parquet(out).count()


def test_readers_share_a_topic_in_small_batches(spark, monkeypatch):
    folder = shared_folder(spark, "test_shared_tables")
    market(spark, 330).write.parquet(f"{folder}/quote_messages.parquet")
    monkeypatch.setattr(stream_queries, "BATCH_SIZE", 10)
    assert len(stream_queries.shared_topic(spark, folder, "quote_messages")) == 3
    rows = stream_queries.ingest_batches(spark, folder).orderBy("sequenceNumber").collect()
    assert [row.sequenceNumber for row in rows] == list(range(330))
    assert [row.batch_id for row in rows] == [k // 10 for k in range(330)]


@pytest.mark.parametrize("query", [stream_queries.post_users_stream, stream_queries.post_users_restart])
def test_readers_find_every_user_once(spark, monkeypatch, query, capsys):
    # Posts made up for this test.
    bodies = [f'{{"includes": {{"users": [{{"id": "{i}", "name": "n"}}, null]}}}}' for i in range(120)]
    folder = shared_folder(spark, "test_post_tables")
    envelopes(spark, bodies).write.parquet(f"{folder}/post_messages.parquet")
    monkeypatch.setattr(stream_queries, "BATCH_SIZE", 4)
    assert len(stream_queries.shared_topic(spark, folder, "post_messages")) == 3
    found = Counter(row.id for row in query(spark, folder).collect())
    assert found == Counter([*map(str, range(120)), *[None] * 120])
    if query is stream_queries.post_users_stream:
        assert "post_users_2, batch 0" in capsys.readouterr().out


def test_every_topic_partition_fills_its_own_batches(spark, monkeypatch):
    folder = shared_folder(spark, "test_partition_tables")
    messages = market(spark, 130).withColumn("partition", (F.col("sequenceNumber") % 2).cast("string"))
    messages.write.parquet(f"{folder}/quote_messages.parquet")
    monkeypatch.setattr(stream_queries, "BATCH_SIZE", 10)
    monkeypatch.setattr(stream_queries, "SUBSCRIBED", str(messages.where("sequenceNumber = 30").first().enqueuedTime.astimezone(dt.timezone.utc)))
    rows = stream_queries.live_topic_read(spark, folder).orderBy("partition", "sequenceNumber").collect()
    assert sorted(row.sequenceNumber for row in rows) == list(range(30, 130))
    assert Counter(Counter(row.batch_id for row in rows).values()) == {10: 10}
    assert all(a.batch_id <= b.batch_id for a, b in zip(rows, rows[1:]) if a.partition == b.partition)


@pytest.mark.parametrize("query", [stream_queries.live_crossover_job, stream_queries.stream_signals_query])
def test_small_batches_have_few_state_tasks(spark, monkeypatch, query, capsys):
    folder = shared_folder(spark, "test_state_tables")
    market(spark, 300).write.parquet(f"{folder}/quote_messages.parquet")
    runs = []
    monkeypatch.setattr(stream_queries, "drain", lambda run: runs.append(drain(run)))
    query(spark, folder)
    assert [run.lastProgress["stateOperators"][0]["numShufflePartitions"] for run in runs] == [2]
