"""Tests for near-duplicate vector grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np

from ledgerdock.llm.embeddings import near_duplicate_vectors, estimate_required_passes
from tests.llm.support import brute_force_components
from tests.support import as_multiset, create_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_neighbor_counts_and_components_match_brute_force(large):
    rng = np.random.default_rng(0)

    def make_cluster(size: int, stddev: float) -> np.ndarray:
        return normalize_rows(rng.normal(size=(1, 32))) + rng.normal(
            0, stddev, (size, 32)
        )

    random_walk = rng.normal(size=32) + np.cumsum(rng.normal(0, 0.25, (30, 32)), axis=0)
    cluster = make_cluster(60, 0.05)
    matrix = np.vstack(
        [
            make_cluster(300, 0.01),
            cluster,
            cluster[:9],
            3 * cluster[:4],
            random_walk,
            make_cluster(200, 9),
        ]
    )
    rng.shuffle(matrix)
    is_similar = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    labels = brute_force_components(len(matrix), lambda i, j: is_similar[i, j])

    vectors = create_df(large, EMBEDDING_SCHEMA, enumerate(matrix.tolist())).coalesce(3)
    actual = near_duplicate_vectors(vectors, window=32, passes_at_once=8, tile_rows=16)
    expected = [
        (n, is_similar[n].sum() - 1, label, n == label)
        for n, label in enumerate(labels)
    ]
    assert sorted(actual.collect()) == expected


def test_detects_isolated_pairs_only_above_similarity_threshold(spark):
    rng, num_pairs = np.random.default_rng(1), 4_000
    base = normalize_rows(rng.normal(size=(num_pairs, 64)))
    noise = rng.normal(size=(num_pairs, 64))
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    cosines = np.where(np.arange(num_pairs) % 2, 0.900001, 0.899999)[:, None]
    matrix = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    vectors = create_df(spark, EMBEDDING_SCHEMA, enumerate(matrix.tolist()))
    actual = near_duplicate_vectors(vectors, window=64, passes_at_once=32)
    actual = actual.where("NOT kept").collect()
    assert all(
        row.vec_id % 2 and row.component_id == row.vec_id - num_pairs for row in actual
    )
    assert len(actual) >= 0.995 * num_pairs / 2


def test_required_passes_increase_with_vector_count():
    passes = [
        estimate_required_passes(size, 0.9, 256, 0.99)
        for size in (0, 256, 10**5, 10**9)
    ]
    assert passes == [1, 1, 16, 135]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = [(20 + n, vector) for n, vector in enumerate(invalid_vectors)]
    rows += [(None, [1.0, 0.0]), (4, [1.0, 0.0]), (4, [1.0, 0.0]), (5, [1e300, 1e290])]
    rows += [(5, [0.0, 1e-300]), (6, [1.0, 0.0, 0.0])]
    schema = f"{EMBEDDING_SCHEMA}, id string, vector string, kept string"
    actual = near_duplicate_vectors(create_df(spark, schema, rows).coalesce(3))
    expected = [(20 + n, 0, 20 + n, True) for n in range(len(invalid_vectors))]
    expected += [
        (None, 3, 4, False),
        (4, 3, 4, True),
        (4, 3, 4, True),
        (5, 3, 4, False),
    ]
    expected += [(5, 0, 5, True), (6, 0, 6, True)]
    assert as_multiset(actual) == as_multiset(expected)
    without_counts = near_duplicate_vectors(
        create_df(spark, schema, rows).coalesce(3), count_links=False
    )
    assert as_multiset(without_counts) == as_multiset(
        (vec_id, *rest) for vec_id, _, *rest in expected
    )


def test_handles_empty_input(spark):
    assert (
        near_duplicate_vectors(create_df(spark, EMBEDDING_SCHEMA, [])).collect() == []
    )
