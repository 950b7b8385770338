"""Text operators against brute-force versions on small tables with odd rows (all texts are made up)."""

import os
import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tickweave.llm import (boosted_trees, byte_bpe, cross_entropy, decontamination, labels, line_dedup,
                           quality_classifier, quality_rules, simhash, token_counts, toxicity, url_filters)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def texts():
    """Random texts of few words, so that words, lines and windows repeat; and odd ones."""
    chance = random.Random(5)
    words = "the of und Stone river, ÉCOLE naïve 中文 a## b|c x! long-word it's 42 　 ñ".split(" ")
    made = ["".join(chance.choice(words) + chance.choice("    \n\t") for _ in range(chance.choice((3, 30, 200))))
            for _ in range(60)]
    shared = "This line is shared by several documents."
    return [*made, *made[:6], None, "", " \n\t ", "word", f"{shared}\nown", f"  {shared.upper()} \nother", shared,
            PASSAGE, f"Before. {PASSAGE.upper()}! After", "so " * 30_000, "x" * 100_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, text, "en", 0) for k, text in enumerate(texts)] + [(None, "no id", "en", 0), (3, texts[3], "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_words int").repartition(3).cache()


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_rules_count_like_plain_python(docs):
    for row in quality_rules.apply_rules(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = blank_words(row.text)
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen, lines = Counter(windows), [line for line in (row.text or "").split("\n") if blank_words(line)]
        repeated = {k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)),
            len(re.findall(r"[#*$%&|<>]", row.text or "")))
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_form_feeds_are_blank_and_the_letter_f_is_not(spark):
    docs = spark.createDataFrame([(1, "f\nf\nff"), (2, "\f\n\f\nown")], "doc_id long, text string")
    counts = {row.doc_id: (row.n_lines, row.n_dup_lines) for row in quality_rules.apply_rules(docs).collect()}
    assert counts == {1: (3, 1), 2: (1, 0)}


def test_shared_lines_stay_in_the_last_document_only(docs, texts):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(k)
    kept = line_dedup.drop_shared_lines(docs)
    assert kept.columns == ["doc_id", "text", "row", "n_words", "n_lines", "n_dropped"]
    for row in kept.filter("doc_id is not null").collect():
        lines = (texts[row.doc_id] or "").split("\n")
        left = [line for line in lines if len(holders.get(key(line), ())) < 3 or max(holders[key(line)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(left), len(lines), len(lines) - len(left))


@pytest.mark.parametrize("pass_windows", [500_000, 2])
def test_benchmark_passages_are_found_and_cut(spark, docs, monkeypatch, pass_windows):
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", pass_windows)
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, "nine TEN eleven"), (3, None), (4, "--"), (None, "so so"),
                                       (1, PASSAGE)], "item_id long, text string")
    found = {row.text: row.passages for row in decontamination.find_passages(docs, benchmark).collect()}
    assert found[PASSAGE].items == [1, 2] and found[PASSAGE].spans == [(0, 12)]
    assert found[f"Before. {PASSAGE.upper()}! After"].spans == [(1, 13)]
    assert found[None].n_words == 0 and sum(bool(passages.items) for passages in found.values()) == 2
    before = dict(docs.select("doc_id", "text").collect())
    after = dict(decontamination.remove_passages(docs, benchmark).select("doc_id", "text").collect())
    changed = [text for k, text in after.items() if text != before[k]]
    assert sorted(changed) == ["\n", "Before. \n! After"]


def test_a_large_benchmark_is_searched_group_by_group(spark, docs, monkeypatch):
    monkeypatch.setattr(decontamination, "PASS_WINDOWS", 1)
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, "nine TEN eleven")], "item_id long, text string")
    clashing = docs.withColumnRenamed("row", "passages")
    for searched in (decontamination.find_passages(docs, benchmark), decontamination.remove_passages(clashing, benchmark)):
        # One task never holds two groups.
        assert searched._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert searched.columns == clashing.columns


@pytest.mark.parametrize("max_bits, max_compared", [(2, 1000), (2, 1), (1, 1000), (1, 1)])
def test_components_join_all_close_fingerprints(spark, monkeypatch, max_bits, max_compared):
    chance = random.Random(max_bits)
    centres = [chance.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum(1 << chance.randrange(64) for _ in range(n)) & (1 << 64) - 1 for c in centres for n in (0, 1, 1, 2, 2, 3)}
    ids = {p - (1 << 64 if p >> 63 else 0): k for k, p in enumerate(sorted(prints))}
    table = spark.createDataFrame([(p, k) for p, k in ids.items()], "fingerprint long, node long")
    links = simhash.close_links(table, max_bits, max_compared)
    found = dict(simhash.connected_components(links).collect())
    group = {k: k for k in ids.values()}
    for _ in ids:
        for a, j in ids.items():
            for b, k in ids.items():
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits:
                    group[j] = group[k] = min(group[j], group[k])
    assert {k: found.get(k, k) for k in group} == group


def test_fingerprints_follow_the_majority_of_shingle_bits(docs):
    for row in simhash.near_duplicates(docs, 3, 2).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = [word.translate(LOWER) for word in blank_words(row.text)]
        shingles = [" ".join(words[k:k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        ones = Counter(bit for text, n in Counter(shingles).items() for bit in range(64) for _ in range(n)
                       if xxhash.xxh64_intdigest(text.encode(), 42) >> bit & 1)
        assert row.fingerprint & (1 << 64) - 1 == sum(1 << bit for bit, n in ones.items() if 2 * n > len(shingles))
        assert row.component_id <= row.doc_id


def test_token_counts_equal_whole_text_encoding(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    special = docs.select("text").union(docs.sparkSession.createDataFrame(
        [("a<|endoftext|>b <|ENDOFTEXT|>. it's é.",)], "text string"))
    whole = Tokenizer.from_file(path)
    for text, n in special.select("text", token_counts.token_count(F.col("text"), path)).collect():
        assert n == len(whole.encode(text or "", add_special_tokens=False))


def test_byte_bpe_equals_the_rank_encoder_and_round_trips(docs):
    import base64
    from pathlib import Path

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.read_ranks(path)
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, Path(path).read_bytes().splitlines())}
    exact = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = (docs.select("text", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
            .select("*", byte_bpe.decode(F.col("ids"), vocabulary).alias("back"),
                    byte_bpe.token_offsets(F.col("ids"), vocabulary).alias("offsets"),
                    byte_bpe.decode_text(F.slice("ids", 1, 1), vocabulary).alias("first"),
                    byte_bpe.round_trip(F.col("text"), vocabulary).alias("both")).collect())
    for row in rows:
        text = row.text or ""
        if len(text) < 50_000:
            assert row.ids == exact.encode_ordinary(text)
            assert [offset.char for offset in row.offsets] == exact.decode_with_offsets(row.ids)[1]
        assert bytes(row.back).decode() == text
        assert row.first == exact.decode(row.ids[:1])
        assert (row.both.token_ids, row.both.decoded.decode()) == (row.ids, text)


def test_byte_bpe_runs_on_executors_without_this_package(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    task = (byte_bpe.encode_batches, [pa.array(["stone river", None])], byte_bpe.read_ranks(path).definition)
    (tmp_path / "task").write_bytes(cloudpickle.dumps(task))
    code = ("import importlib.util, pickle\n"
            "assert importlib.util.find_spec('tickweave') is None\n"
            "encode, *arguments = pickle.load(open('task', 'rb'))\n"
            "print([len(ids) for ids in list(encode(iter(arguments[0]), arguments[1]))[0]])")
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    run = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert run.stdout == "[2, 0]\n", run.stderr


def labelled(spark, folder):
    read = lambda name: spark.read.parquet(f"{folder}/sf0.1/{name}.parquet")
    return read("documents"), read("labels")


def test_toxicity_finds_held_out_toxic_documents(spark, data_dir, docs):
    texts, marks = labelled(spark, data_dir)
    held_out = labels.fold("doc_id", 5) == 0
    weights = toxicity.fit(labels.labelled_texts(texts, marks, "toxic", ~held_out, toxicity.MAX_TRAINING_ROWS))
    scored = (texts.join(marks.filter(held_out), "doc_id").select("toxic", toxicity.toxicity(F.col("text"), weights))
              .collect())
    assert sum((score >= 0.5) == bool(toxic) for toxic, score in scored) > 0.95 * len(scored)
    assert all(0 <= score <= 0.5 for score, in docs.select(toxicity.toxicity(F.col("text"), weights)).collect())
    none = toxicity.fit(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert docs.select(F.max(toxicity.toxicity(F.col("text"), none))).first()[0] < 1e-9


def test_quality_trees_tell_held_out_junk_from_prose(spark, data_dir, docs):
    texts, marks = labelled(spark, data_dir)
    held_out = labels.fold("doc_id", 4) == 2
    forest = quality_classifier.fit(labels.labelled_texts(texts, marks, "quality", ~held_out, 2000))
    scored = (texts.join(marks.filter(held_out), "doc_id")
              .select("quality", quality_classifier.quality(F.col("text"), forest)).collect())
    assert sum((score >= 0.7) == bool(good) for good, score in scored) > 0.97 * len(scored)
    assert docs.select(quality_classifier.quality(F.col("text"), forest)).count() == docs.count()
    untrained = boosted_trees.fit(quality_classifier.text_statistics(pa.array([], pa.string())), np.zeros(0))
    assert untrained.probability(quality_classifier.text_statistics(pa.array([""]))) < 1e-9


def test_few_lines_that_occur_once_are_suspected(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MOST_BITS", 1 << 15)
    rows = [(k, "\n".join(["This line is in every document.", *(f"line {k} {j} that occurs only once" for j in range(50))]))
            for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lines = [row.doc_id for part in line_dedup.suspected_lines(docs, 20) for row in part.collect()]
    assert set(lines) == set(range(400)) and len(lines) < 400 + 0.1 * 20_000
    assert line_dedup.drop_shared_lines(docs).agg(F.sum("n_dropped")).first()[0] == 399


def test_target_model_prefers_its_own_words(spark):
    docs = spark.createDataFrame([(1, "red green blue " * 20), (2, "north south east " * 20), (3, ""), (None, None),
                                  (4, "red green blue " * 20), (5, "north south east " * 20), (6, "red green blue " * 20)],
                                 "doc_id long, text string")
    scores = {row.doc_id: row[1:] for row in cross_entropy.score(docs, docs.filter("doc_id in (1, 4)")).collect()}
    assert scores[1][3] < 0 < scores[2][3] and scores[1][0] == 60
    # A text of the same kind outside the target is about as close to it.
    assert abs(scores[6][3] - scores[1][3]) < 0.1 * abs(scores[2][3] - scores[1][3])
    assert scores[3] == scores[None] == (0, 0, 0, 0)


@pytest.mark.parametrize("distinct", [40_000, 200_000])
def test_models_count_every_word_and_pair(spark, monkeypatch, distinct):
    monkeypatch.setattr(cross_entropy, "BLOCK_WORDS", 50_000)
    chance = random.Random(3)
    made = [[f"w{chance.randrange(distinct)}" for _ in range(5_000)] for _ in range(60)]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(made)], "doc_id long, text string")
    losses = []
    for texts in (made[:20], made):
        all_words = Counter(word for text in texts for word in text)
        all_pairs = Counter(pair for text in texts for pair in zip(text, text[1:]))
        vocabulary = len({word for text in made for word in text})

        def mean_loss(number, text):
            # The scored text itself doesn't count.
            own = number < len(texts)
            words = all_words - Counter(text) if own else all_words
            pairs = all_pairs - Counter(zip(text, text[1:])) if own else all_pairs
            size = 5_000 * (20 - (number < 20))
            share = size / (5_000 * (len(texts) - own))

            def loss(before, word):
                joint, history = share * pairs[before, word], share * words[before] if before else 0
                single = (share * words[word] + 1) / (size + vocabulary)
                return -np.log((joint + 20 * single) / (max(history, joint) + 20))

            return np.mean([loss(*pair) for pair in zip([None, *text], text)])

        losses.append([mean_loss(*numbered) for numbered in enumerate(made)])
    found = cross_entropy.score(docs, docs.filter("doc_id < 20")).orderBy("doc_id").toPandas()
    assert np.allclose(found[["target_loss", "background_loss"]].T, losses, rtol=1e-9)


def test_captures_meet_the_entries_of_their_time(spark):
    entries = spark.createDataFrame([
        ("spam", "Example.com", "add", 10), ("spam", "example.com", "remove", 20), ("spam", "example.com", "add", 30),
        ("adult", "b.org/x", "add", 0), ("adult", None, "add", 0), ("tie", "b.org", "add", 5), ("tie", "b.org", "remove", 5),
    ], "list string, pattern string, action string, dated long")
    captures = spark.createDataFrame([
        (1, "http://www.example.com/a", 9), (2, "http://www.example.com/a", 10), (3, "https://example.com:8/?q", 20),
        (4, "example.com", 99), (5, "http://b.org/X/y", 6), (6, "http://b.org/xy", 6), (7, None, 6), (8, "notexample.com", 15),
        (2, "http://www.example.com/a", 10)], "page_id long, url string, fetched long")
    found = {row.page_id: row.lists for row in url_filters.lists_at_fetch(captures, entries).collect()}
    assert found == {1: [], 2: ["spam"], 3: [], 4: ["spam"], 5: ["adult"], 6: [], 7: [], 8: []}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert line_dedup.drop_shared_lines(none).count() == 0
    assert simhash.near_duplicates(none, 3, 2).count() == 0
    assert decontamination.find_passages(none, benchmark).count() == 0
    assert decontamination.find_passages(docs, benchmark).filter("size(passages.items) > 0").count() == 0
    assert quality_rules.apply_rules(none).count() == 0
    assert cross_entropy.score(none, none).count() == 0
