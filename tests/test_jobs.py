"""Whole jobs over stored tables, held against their simpler counterparts or plain Python."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tickweave.plans import archive_queries, post_queries, quote_queries, signal_queries, stream_queries
from tickweave.sources import read_table


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def counted(df, columns):
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("streamed, stored", [
    (stream_queries.quote_ingest_restart, quote_queries.quote_parse),
    (stream_queries.post_users_stream, post_queries.post_users),
    (stream_queries.post_users_restart, post_queries.post_users),
    (stream_queries.stream_distinct_instruments, quote_queries.distinct_instruments),
    (stream_queries.stream_current_average, signal_queries.current_average),
])
def test_streams_end_with_the_rows_of_the_stored_table(spark, folder, streamed, stored):
    expected = stored(spark, folder)
    found = streamed(spark, folder)
    assert sorted(found.columns) == sorted(expected.columns)
    rows = counted(expected, expected.columns)
    assert rows and counted(found, expected.columns) == rows


def test_records_are_the_pairs_as_text(spark, folder):
    def texts(rows, *extra):
        return {(row.Instrument, f"{row.end:%Y-%m-%d %I:%M:%S}", *(row[name] for name in extra),
                 round(row.slow_avg, 6), round(row.fast_avg, 6)) for row in rows.collect()}

    def stored(rows, *extra):
        collected = rows.collect()
        assert {(row.slow_window_span, row.fast_window_span, row.userID) for row in collected} == {
            ("60", "15", signal_queries.USER)}
        return {(row.Instrument, row.end_date, *(row[name] for name in extra),
                 round(float(row.slow_avg), 6), round(float(row.fast_avg), 6)) for row in collected}

    # Collected times are in the local zone of the Python process; as text they are in UTC.
    def in_utc(rows):
        return rows.withColumn("end", F.col("end").cast("timestamp_ntz"))

    assert stored(signal_queries.average_records(spark, folder)) == texts(in_utc(signal_queries.average_pairs(spark, folder)))
    assert (stored(signal_queries.decision_records(spark, folder), "decision")
            == texts(in_utc(signal_queries.crossover_signals(spark, folder)), "decision"))


def test_the_report_counts_what_the_replay_sends(spark, folder):
    sent = archive_queries.archive_replay(spark, folder).count()
    assert archive_queries.replay_publish_report(spark, folder).collect() == [(sent, False)] and sent > 0
