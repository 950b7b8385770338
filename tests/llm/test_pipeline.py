"""The training-corpus pipeline over a small corpus (all texts are made up)."""

import random

import pytest

import corpus_pipeline

WORDS = "river stone bridge harbour lantern meadow winter letter garden window silver market".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chance = random.Random(7)
    prose = lambda n: " ".join(chance.choice(WORDS) + str(chance.randrange(90)) for _ in range(n)) + "."
    notice = "This notice stands below every article here."
    good = [f"{prose(60)}\n{prose(50)}" for _ in range(60)]
    passage = prose(14)
    rows = [(k, text, "en", "web", 0) for k, text in enumerate(good)]
    rows += [(100 + k, "$$ ## || <> " * 40, "en", "web", 0) for k in range(60)]
    rows += [(200, good[3], "en", "web", 0), (201, f"{good[4]}\n{passage}", "en", "web", 0)]
    rows += [(210 + k, f"{prose(80)}\n{notice}", "en", "web", 0) for k in range(4)]
    rows += [(300, None, None, None, None), (301, "", "en", "web", 0), (None, None, None, None, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars long")
    write("benchmark", [(1, passage), (2, None)], "item_id long, text string")
    write("labels", [(k, int(k < 100), 0) for k in (*range(60), *range(100, 160))], "doc_id long, quality int, toxic int")
    return path, dict((row[0], row[1]) for row in rows), passage, notice


def test_every_stage_takes_effect_and_clean_documents_pass(spark, folder):
    path, texts, passage, notice = folder
    found = {row.doc_id: row for row in corpus_pipeline.run(spark, path).collect()}
    assert not set(found) & {*range(100, 160), 200, 300, 301, None}
    assert {*range(60), 210, 211, 212, 213} <= set(found)
    assert all(found[k].text == texts[k] for k in range(60) if k not in (3, 4))
    assert [notice in found[k].text for k in range(210, 214)] == [False, False, False, True]
    assert 201 not in found or passage not in found[201].text
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in found.values())


def test_without_labels_all_documents_pass_the_classifier(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet")
    with pytest.warns(UserWarning, match="label"):
        assert corpus_pipeline.good_documents(spark, docs.filter("doc_id between 200 and 250"), folder[0]).count() == 6


def test_each_stage_takes_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder[0]).count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.own_lines, corpus_pipeline.clean_of_benchmarks])
def test_texts_are_rewritten_once(spark, folder, stage, capsys):
    stage(spark, spark.read.parquet(f"{folder[0]}/documents.parquet"), folder[0]).explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
