"""Tests for the built-in corpus jobs against reference SQL, and for the pipeline on synthetic data."""

from __future__ import annotations

import math
from random import Random

import pytest

import corpus_pipeline
from ledgerdock.llm import jobs
from ledgerdock.llm.rows import store
from tests.awkward_data import write_tables
from tests.llm.support import replace_random_words, make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, get_sample_data_dir

EXACT_JOBS = [
    jobs.archived_pages,
    jobs.near_duplicates,
    jobs.contamination,
    jobs.repeated_passages,
    jobs.similar_embeddings,
]


@pytest.fixture(scope="module")
def sample_with_odd_rows(spark, tmp_path_factory) -> str:
    """Write the sample tables plus two copies of each edge-case text and vector, with unique ids."""
    texts = [text for _, text in make_edge_case_rows() if len(text or "") < 30_000] * 2
    vectors = [
        None,
        [0.0] * 64,
        [None] * 64,
        [math.inf] * 64,
        [1.0] * 64,
        [2.0] * 63 + [0.0],
    ] * 2
    extra_rows = {
        jobs.DOCUMENTS: [(-n, text) for n, text in enumerate(texts, 1)],
        jobs.PAGES: [(-n, None, text) for n, text in enumerate(texts, 1)],
        jobs.BENCHMARK: [(-1, None), (-2, ""), (-3, "東京 ΟΔΟΣ")],
        jobs.EMBEDDINGS: [(-n, vector) for n, vector in enumerate(vectors, 1)],
    }
    tables = {
        t: t.read(spark, get_sample_data_dir("sf0.01")).collect() + rows
        for t, rows in extra_rows.items()
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), tables)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, sample_with_odd_rows, job):
    assert_matches_sql(spark, job, sample_with_odd_rows)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(8)
    benchmark_item = generate_text(rng, 30)
    original = "\n".join(generate_text(rng, 60) for _ in range(3))
    clean_texts = {100 + n: generate_text(rng, 80) for n in range(60)}
    injected = {
        "junk": {
            200 + n: generate_text(rng, 80).upper().replace(" ", "!! ")
            for n in range(10)
        },
        "copies": {
            301 + n: replace_random_words(rng, original, n % 2) for n in range(12)
        },
        "leak": {400: f"{generate_text(rng, 50)} {benchmark_item}"},
    }
    texts = (
        clean_texts
        | {300: original}
        | injected["junk"]
        | injected["copies"]
        | injected["leak"]
    )
    rows = [
        (n, f"{text}\nPage {n} of our site") for n, text in texts.items()
    ] + make_edge_case_rows()
    tables = {
        jobs.DOCUMENTS: rows,
        jobs.BENCHMARK: [(1, benchmark_item)],
        jobs.LABELS: [(1, None, None)],
    }
    data_dir = write_tables(tmp_path, tables)

    conflicting_columns = [
        f"'own' AS {name}" for name in ("key", "accepted", "n_lines", "kept", "n_hit")
    ]
    docs = jobs.DOCUMENTS.read(spark, data_dir).selectExpr("*", *conflicting_columns)
    removed_ids_by_stage = [
        {*injected["junk"], 1, 2, 3},
        set(),
        set(injected["copies"]),
        set(injected["leak"]),
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        output_df = store(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes
        removed_df = docs.select("doc_id").subtract(output_df.select("doc_id"))
        assert {row.doc_id for row in removed_df.collect()} == expected, name
        docs = output_df
    remaining_by_id = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert all(
        remaining_by_id[n] == (text, len(text))
        for n, text in (clean_texts | {300: original}).items()
    )
    assert docs.where("doc_id = 5").count() == 1

    pieces = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert {
        piece.doc_id for piece in pieces.select("doc_id").collect()
    } == remaining_by_id.keys()


def test_pipeline_handles_empty_input(spark, tmp_path):
    tables = {jobs.DOCUMENTS: [], jobs.BENCHMARK: []}
    assert corpus_pipeline.run(spark, write_tables(tmp_path, tables)).collect() == []
