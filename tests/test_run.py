from tickweave.run import available


def test_runner_reaches_every_query_family():
    names = set(available())
    for expected in ["crossover_signals", "quote_parse", "post_users", "long_word_count", "archive_scan",
                     "stream_signals_query", "quote_ingest", "multi_run_signals"]:
        assert expected in names
    assert not any(n.startswith("_") for n in names)
