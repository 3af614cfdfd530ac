"""Filtering stages of the corpus pipeline on small tables with odd rows. Texts and the password are made up for the test."""

import random

import pytest

import corpus_pipeline

LAW = "doc_id long, text string, lang string, source string, n_chars long, _row string, _quality int, _spans int"


def prose(seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(120))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(1), prose(2), prose(2), None, "", prose(3) + " password = Zx81kQ00pLm", prose(4)]
    rows = [(i, t, "en", "web", len(t or ""), f"r{i}", i, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LAW).coalesce(1)


def test_one_of_each_group_stays_with_all_its_columns(spark, docs):
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r["_row"]) for r in kept.collect()) == [(i, f"r{i}") for i in (0, 1, 3, 5, 6)]
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_secrets_are_replaced_and_lengths_follow(spark, docs):
    before, after = ({r.doc_id: r for r in d.collect()} for d in (docs, corpus_pipeline.redact_secrets(spark, docs, "")))
    assert after[5].text == prose(3) + " <SECRET>" and after[5].n_chars == len(after[5].text)
    assert all(after[i] == before[i] for i in before if i != 5)
