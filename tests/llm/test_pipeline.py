"""Every stage of the corpus pipeline on a small made-up corpus with nulls, empty texts, repeats and clashing columns."""

import random

import pytest

import corpus_pipeline
from diamondmart.session import new_work_dir

SECRET = "password=hunter2hunter2"  # made up for the test
ITEM = " ".join(f"item{i}" for i in range(30))
CLASHING = "doc_id long, text string, lang string, source string, n_chars long, size int, start string, kept int, both string, score int"


def corpus():
    """Rows of (doc_id, text); documents 40 and above carry what a stage should act on."""
    pick = random.Random(2)
    said = lambda words, n=60: " ".join(pick.choice(words) for _ in range(n))
    calm, rude = [f"calm{i}" for i in range(300)], [f"rude{i}" for i in range(20)]
    texts = {i: said(rude if i % 4 == 0 else calm) for i in range(40)}
    texts |= {40: None, 41: "", 42: " \n", 43: texts[1], 44: texts[1] + " more", 45: f"see {ITEM} end", 46: f"{said(calm)} {SECRET}", 47: said(rude)}
    return texts


@pytest.fixture(scope="module")
def folder(spark):
    path = new_work_dir(spark, "pipeline-test")
    rows = [(i, t, "en", "web", None if t is None else len(t), 1, "s", 0, "b", 9) for i, t in corpus().items()]
    spark.createDataFrame(rows, CLASHING).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, None if i == 5 else int(i % 4 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_acts_on_what_it_should(spark, folder):
    docs, texts = spark.read.parquet(f"{folder}/documents.parquet"), corpus()
    stages = dict(corpus_pipeline.STAGES)

    def kept(name):
        result = stages[name](spark, docs, folder)
        assert result.columns == docs.columns
        return {r.doc_id: r.text for r in result.collect()}

    calm = kept("toxicity")
    assert 47 not in calm and {1, 2, 3, 40, 41, 42, 43, 45, 46} <= set(calm)
    # One document of each group stays; empty texts are no copies of each other.
    assert {43, 44} == set(texts) - set(kept("near duplicates"))
    assert {45} == set(texts) - set(kept("benchmark decontamination"))
    redacted = kept("secret scan")
    assert set(redacted) == set(texts) and SECRET not in redacted[46]
    assert {i: t for i, t in redacted.items() if i != 46} == {i: t for i, t in texts.items() if i != 46}
    tokens = stages["tokens"](spark, docs, folder).collect()
    assert {r.doc_id for r in tokens} == set(texts) and all(r.restored and r.n_tokens == len(r.token_ids) for r in tokens)


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name


def test_the_whole_pipeline(spark, folder):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert not {43, 44, 45, 47} & set(rows) and {1, 2, 3, 40, 41, 42, 46} <= set(rows)
    assert all(r.restored for r in rows.values())
