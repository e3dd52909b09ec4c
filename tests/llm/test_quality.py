"""Tests for the label model on simulated labeling functions, and the classifier on held-out labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ledgerdock.llm.jobs import DOCUMENTS, LABELS
from ledgerdock.llm.quality import (
    INSULTS,
    drop_low_quality,
    fit_quality_model,
    learn_insults_from_labels,
    score_quality,
)
from ledgerdock.llm.weak_labels import ABSTAIN, BAD, GOOD, LabelModel
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
)
from tests.support import as_multiset, get_sample_data_dir

# Synthetic texts: two acceptable, one junk and one abusive.
HIGH_QUALITY_TEXTS = [
    "The ferry leaves at nine, and the crossing takes about an hour in calm weather.",
    "Yes.",
]
LOW_QUALITY_TEXTS = [
    "BUY!! NOW!! " * 40,
    "You stupid idiot, only a pathetic loser would write such trash.",
]


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.9, 0.6, 0.75, 0.4])
    specificity = np.array([0.95, 0.99, 0.7, 0.9])
    is_bad = rng.random((200_000, 1)) < 0.2
    predicted_bad = rng.random((200_000, 4)) < np.where(
        is_bad, sensitivity, 1 - specificity
    )
    votes = np.where(
        rng.random((200_000, 4)) < 0.3, ABSTAIN, np.where(predicted_bad, BAD, GOOD)
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.sensitivity == pytest.approx(sensitivity, abs=0.02)
    assert model.specificity == pytest.approx(specificity, abs=0.02)


def test_detects_held_out_junk_and_abuse_and_accepts_clean_documents(spark):
    docs, labels = (
        table.read(spark, get_sample_data_dir("sf0.1")) for table in (DOCUMENTS, LABELS)
    )
    train_df = docs.where("doc_id % 5 > 0")
    test_df = docs.where("doc_id % 5 = 0")
    model = fit_quality_model(
        train_df, [*INSULTS, *learn_insults_from_labels(train_df, labels)]
    )
    scores = score_quality(test_df.join(labels, "doc_id"), model).toPandas()
    assert ((scores.junk_score > 0.5) == (scores.quality == 0)).mean() > 0.99
    assert (scores.abuse_score[scores.toxic == 1] > 0.5).mean() > 0.85
    assert scores.accepted[(scores.quality == 1) & (scores.toxic == 0)].mean() > 0.995
    predictions = model.judge(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), 0.5)
    assert predictions.field("accepted").to_pylist() == [True, True, False, False]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs, labels = (
        table.read(spark, get_sample_data_dir("sf0.01"))
        for table in (DOCUMENTS, LABELS)
    )
    clean_df = docs.join(labels.where("quality = 1 AND toxic = 0"), "doc_id")
    assert (
        drop_low_quality(clean_df, fit_quality_model(clean_df)).count()
        == clean_df.count()
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, "accepted")
    model = fit_quality_model(docs)
    rows = score_quality(docs, model).collect()
    assert len(rows) == 12 and preserves_extra_columns(rows)
    assert all(0 <= row.junk_score <= 1 and 0 <= row.abuse_score <= 1 for row in rows)
    assert [row.accepted for row in rows] == [
        bool((row.text or "").strip()) for row in rows
    ]
    accepted_df = drop_low_quality(docs, model).select("doc_id", "text", "accepted")
    assert as_multiset(accepted_df) == as_multiset(
        (*row[:2], "own") for row in rows if row.accepted
    )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, fit_quality_model(empty_df)).collect() == []
