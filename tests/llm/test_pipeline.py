"""Stages of the corpus pipeline on made-up rows that share or lack an id."""

from __future__ import annotations

import pytest

import corpus_pipeline

FIRST = "the quick brown fox jumps over the lazy dog near the quiet river bank at dawn"
OTHER = "seven tall ships carried salt and copper wire across a cold northern sea last winter"
THIRD = "our school garden grows beans squash and sweet corn behind the old brick library wall"


@pytest.fixture()
def docs(spark):
    rows = [(1, FIRST, "en"), (1, FIRST, "en"), (1, OTHER, "en"), (2, FIRST, "en"),
            (None, THIRD, "en"), (None, FIRST, "en"), (3, None, None), (4, "123 456", "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_one_document_of_each_near_duplicate_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("text IS NOT NULL"), "")
    assert kept.columns == docs.columns
    assert sorted((row.doc_id or 0, row.text) for row in kept.collect()) == sorted(
        [(1, FIRST), (1, OTHER), (0, THIRD), (4, "123 456")])


def test_documents_without_letters_go_and_the_others_stay(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.text for row in kept.collect()) == sorted([FIRST] * 4 + [OTHER, THIRD])


def test_columns_of_any_name_stay(spark, docs):
    extra = docs.withColumns({"_document": docs.doc_id, "language": docs.lang, "id": docs.lang})
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, extra, "")
        assert kept.columns == extra.columns
        assert kept.where("NOT _document <=> doc_id OR NOT language <=> lang").isEmpty()


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
