import json

from tickweave.operators import archive
from tickweave.sources.archive import scan_json_arrays


def files(spark):
    rows = [
        ("b.json", '[\n {"Instrument": "EURUSD.LQX", "Ask": 1.20000, "AskTime": "2026-03-02 10:00:00"},\n null,\n "oops"\n]'),
        ("a.json", '[{"Ask": "1.1", "Instrument": "USDJPY.LQX", "AskTime": "2026-03-02 10:00:01"}]'),
        ("c.json", "[]"),
        ("d.json", '[{"Ask": 1.1}, {"Ask"'),  # truncated on purpose
    ]
    return spark.createDataFrame(rows, "file_name string, content string")


def test_scan_numbers_elements_in_file_order(spark):
    got = sorted((r.file_name, r.pos, r.element) for r in scan_json_arrays(files(spark)).collect())
    assert [(f, p) for f, p, _ in got] == [("a.json", 0), ("b.json", 0), ("b.json", 1), ("b.json", 2)]
    assert json.loads(got[1][2])["Ask"] == 1.2
    assert got[2][2] is None and got[3][2] == '"oops"'


def test_repeated_keys_keep_the_file_and_trailing_text_voids_it(spark):
    rows = [("twice.json", '[{"Ask": 1, "Ask": 2}, {"Ask": 3}]'), ("junk.json", '[{"Ask": 1}] junk'),
            ("two.json", '[{"Ask": 1}][{"Ask": 2}]'), ("blank.json", '[{"Ask": 4}]\n ')]  # made up for the test
    got = scan_json_arrays(spark.createDataFrame(rows, "file_name string, content string")).collect()
    assert sorted((r.file_name, r.pos, json.loads(r.element)["Ask"]) for r in got) == [
        ("blank.json", 0, 4), ("twice.json", 0, 2), ("twice.json", 1, 3)]


def test_replay_order_limit_and_null_text(spark):
    msgs = archive.replay_messages(scan_json_arrays(files(spark)), limit=3).collect()
    assert [(r.file_name, r.pos) for r in msgs] == [("a.json", 0), ("b.json", 0), ("b.json", 1)]
    assert msgs[2].message == "null"


def test_backfill_rows_and_ticks(spark):
    elements = scan_json_arrays(files(spark))
    rows = archive.archive_quotes(elements).collect()
    assert sorted((r.file_name, r.pos, r.Instrument) for r in rows) == [("a.json", 0, "USDJPY.LQX"), ("b.json", 0, "EURUSD.LQX")]
    assert archive.archive_ticks(elements).count() == 2


def test_read_json_array_files_from_folder(spark):
    from tickweave.sinks import shared_folder
    from tickweave.sources.archive import read_json_array_files
    from tickweave.streaming.archive import stage_archive_files
    folder = shared_folder(spark, "test_archive_files")
    stage_archive_files(files(spark), folder)
    read = read_json_array_files(spark, folder)
    got = sorted((r.file_name.rsplit("/", 2)[-2], r.pos) for r in scan_json_arrays(read).collect())
    assert [p for _, p in got] == [0, 0, 1, 2]


def test_files_in_single_quotes_give_nothing(spark):
    files = spark.createDataFrame([("a", '[{"Ask": "it\'s"}, null]'), ("b", "[{'Ask': 1}]")], "file_name string, content string")
    assert [(row.file_name, row.element) for row in scan_json_arrays(files).orderBy("pos").collect()] == [
        ("a", '{"Ask":"it\'s"}'), ("a", None)]
