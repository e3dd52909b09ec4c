"""Tests for language identification, including accuracy on held-out documents."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest

from ledgerdock.llm.jobs import DOCUMENTS, languages
from ledgerdock.llm.language import LanguageModel, fit_language_model, identify_language
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
)
from tests.support import create_df, get_sample_data_dir


@pytest.fixture(scope="module")
def sample(spark):
    return DOCUMENTS.read(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="module")
def model(sample):
    return fit_language_model(sample)


def test_predicts_language_of_held_out_documents(spark, sample):
    rows = (
        languages(spark, get_sample_data_dir("sf0.01")).join(sample, "doc_id").collect()
    )
    assert len(rows) == sample.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_model_is_deterministic_and_bounded_in_size(sample, model):
    shuffled_df = sample.union(sample).repartition(5).select("text", "lang")
    assert fit_language_model(shuffled_df) == model
    small_model = fit_language_model(sample, excerpts=10, excerpt_chars=50)
    assert all(
        len(text.decode()) <= 10 * 51 for text in small_model.dictionaries.values()
    )


def test_classification_uses_full_text(sample, model):
    english, french = (
        " ".join(row.text for row in sample.where(sample.lang == lang).take(count))
        for lang, count in (("en", 5), ("fr", 50))
    )
    assert (
        model.classify(pa.array([english + french]), 0.03)[0]["language"].as_py()
        == "fr"
    )


def test_rejects_low_margin_and_breaks_ties_by_language_frequency():
    tied_model = LanguageModel(
        {"b": b"the same sample text", "a": b"the same sample text"}
    )
    (prediction,) = tied_model.classify(
        pa.array(["some sample text"]), 0.03
    ).to_pylist()
    assert prediction == {"language": "und", "best_language": "b", "margin": 0}


def test_handles_edge_case_rows(spark, model):
    rows = identify_language(make_edge_case_documents(spark, "margin"), model).collect()
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.best_language in (model.dictionaries if has_letter else ["und"])
        assert has_letter or row.margin == 0
    assert len(rows) == 12 and preserves_extra_columns(rows)


def test_handles_invalid_training_data_and_empty_input(spark, model):
    invalid_df = create_df(
        spark, "text string, lang string", [("a", None), (None, "en"), ("1", "fr")]
    )
    predictions = identify_language(
        documents(spark, ["word"]), fit_language_model(invalid_df)
    )
    assert predictions.collect() == [(0, "word", "und", "und", 0)]
    assert identify_language(documents(spark, []), model).collect() == []
