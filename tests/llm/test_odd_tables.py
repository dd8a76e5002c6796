"""Empty tables, null columns and columns with clashing names."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from dutyroll.llm import (chat_format, fingerprints, page_labels, page_text, piece_tokens, quality_model, quality_rules,
                          secret_scan, shingle_join, source_mix, toxicity)
from dutyroll.llm.jobs import PIECE_FILE

SCHEMA = "doc_id long, text string, source string, lang string, score double, predicted int, copies int, col string, size long"
OPERATORS = [quality_rules.apply_quality_rules, secret_scan.scan_documents, source_mix.mix_sources, shingle_join.group_similar]


@pytest.mark.parametrize("operator", OPERATORS)
def test_every_row_has_a_result(spark, operator):
    rows = [(1, None, None, None, None, None, None, None, None), (2, "", "web", "en", 0.5, 0, 9, "x", 7),
            (3, "one two three", "web", None, 0.5, 0, 9, "x", 7), (4, "word " * 50_000, None, "en", 0.5, 0, 9, "x", 7)]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.doc_id for r in operator(documents).collect()) == [1, 2, 3, 4]
    assert operator(documents.limit(0)).collect() == []


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.conversation_digests(turns).collect() == []


def test_mix_keeps_columns_with_clashing_names(spark):
    rows = [(i, "some words here", "web", "en", 0.5, 0, 9, "x", 7) for i in range(3)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mix_to_targets(spark, documents, "")
    assert mixed.columns == documents.columns
    assert sorted(map(tuple, mixed.collect())) == rows


def test_models_ignore_columns_with_clashing_names(spark):
    """Labels and documents share column names; empty tables give empty results."""
    documents = spark.createDataFrame([(i, "some words here", "web", "en", 0.5, 0, 9, "x", 7) for i in range(4)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2, i % 2, "x", 1.0) for i in range(4)],
                                   "doc_id long, toxic int, quality int, text string, score double")
    pieces = piece_tokens.load_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    toxic = toxicity.train_toxicity_model(documents, labels)
    good = quality_model.train_quality_model(documents, labels)
    for apply in (lambda d: toxicity.score_toxicity(d, toxic),
                  lambda d: quality_model.score_quality(d.select("doc_id", "text", "source", "copies", "col"), good),
                  lambda d: piece_tokens.encode_documents(d, pieces),
                  lambda d: fingerprints.add_fingerprints(d, {"text": "fingerprint"})):
        assert sorted(r.doc_id for r in apply(documents).collect()) == [0, 1, 2, 3]
        assert apply(documents.limit(0)).collect() == []


def test_pages_with_clashing_names(spark):
    model = page_text.fit_page_model(page_labels.labelled_pages())
    pages = spark.createDataFrame([(1, None, "<p>Some text of a page.</p>", "mine", 5)],
                                  "page_id long, url string, html string, text string, n_chars int")
    assert [r.page_id for r in page_text.extract_pages(pages, model).collect()] == [1]
    assert page_text.extract_pages(pages.limit(0), model).collect() == []
