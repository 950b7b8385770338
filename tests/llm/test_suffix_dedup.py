"""Removal of repeated passages against a plain search (all texts are made up)."""

import random

import pytest

from tickweave.llm import suffix_dedup

LENGTH = 100


def plain_removal(texts):
    """Expected ``(kept, n_removed, n_spans)`` of each text, from a set of all strings seen so far."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        inside = [False] * len(data)
        for start in range(len(data) - LENGTH + 1):
            string = data[start:start + LENGTH]
            if string in seen:
                inside[start:start + LENGTH] = [True] * LENGTH
            seen.add(string)
        spans = sum(now and not before for before, now in zip([False, *inside], inside))
        results[doc_id] = bytes(byte for byte, gone in zip(data, inside) if not gone), sum(inside), spans
    return results


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(11)
    words = "stone river bridge naïve 中文 lantern of the harbour éclair ,".split()
    prose = lambda n: " ".join(chance.choice(words) + str(chance.randrange(300)) for _ in range(n))
    shared, notice = prose(40), prose(15)
    made = [prose(chance.choice((5, 60, 200))) for _ in range(30)]
    near = [text[:k * 7 % len(text)] + "!" + text[k * 7 % len(text):] for k, text in enumerate(made[:15])]
    within = [f"{prose(k)}{shared[k:]} {prose(k + 3)} {notice}" for k in range(25)]
    odd = [None, "", "x" * 99, "x" * 100, "x" * 5000, "ab" * 900, shared * 3, "é" * 400, shared[:99], made[3], made[3]]
    return dict(enumerate([*made, *near, *within, *odd]))


@pytest.mark.parametrize("small", [False, True])
def test_repeated_passages_go_except_where_they_start_first(spark, monkeypatch, texts, small):
    if small:  # many buckets, so that passages cross boundaries, and texts cut into chunks
        monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 2000)
        monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 256)
        monkeypatch.setattr(suffix_dedup, "SENT_BYTES", 3000)
    rows = [(doc_id, text, "own") for doc_id, text in texts.items()] + [(None, texts[1], "own"), (2, texts[2], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    result = suffix_dedup.drop_repeats(docs)
    assert result.columns == ["doc_id", "text", "kept", "n_removed", "n_spans"]
    found = result.collect()
    expected = plain_removal(texts) | {None: (texts[1].encode(), 0, 0)}
    assert len(found) == len(rows)
    assert {row.doc_id: (bytes(row.kept), row.n_removed, row.n_spans) for row in found} == expected


def test_no_texts_give_no_rows(spark):
    assert suffix_dedup.drop_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        suffix_dedup.drop_repeats(spark.createDataFrame([], "doc_id long, text string"), length=20)
