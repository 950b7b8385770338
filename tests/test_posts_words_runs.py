import json
from tickweave.operators import  words


def post(users=None, rules=None, data=None, drop=()):
    body = {"data": data or {"id": "1", "text": "hi $EURUSD", "author_id": "9", "created_at": "2026-03-02T10:00:00.000Z"},
            "includes": {"users": users}, "matching_rules": rules}
    for k in drop:
        body.pop(k)
    return json.dumps(body)


# Made-up accounts for the tests.
ANA = {"username": "ana", "id": "10", "name": "Ana  ", "created_at": "2012-01-01T00:00:00.000Z"}
BO = {"username": "bo", "id": "11", "created_at": "2013-01-01T00:00:00.000Z"}


def test_long_word_count_examples(spark):
    df = spark.createDataFrame([("test",), ("abc",), ("another long one",)], "word string")
    assert words.long_word_count(df).collect()[0].long_words == 2
    empty = spark.createDataFrame([], "word string")
    assert [r.long_words for r in words.long_word_count(empty).collect()] == [0]


def test_long_words_measure_utf16(spark):
    df = spark.createDataFrame([(1, "a\U0001F600b"), (2, "abc"), (3, None), (4, "  a "), (5, "")],
                               "sample_id long, word string")
    assert sorted(r.sample_id for r in words.long_words(df).collect()) == [1, 4]
    lengths = {r.sample_id: (r.utf16_length, r.code_points) for r in words.string_lengths(df).collect()}
    assert lengths == {1: (4, 3), 2: (3, 3), 3: (None, None), 4: (4, 4), 5: (0, 0)}
