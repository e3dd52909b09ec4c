"""Tests for near-duplicate grouping against brute force, and for MinHash signature statistics."""

from __future__ import annotations

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from ledgerdock.llm import minhash as minhash_module
from ledgerdock.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    ascii_lower,
    documents,
    replace_random_words,
    preserves_extra_columns,
    brute_force_components,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import as_multiset, create_df, work_of


def shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


@pytest.mark.parametrize("size", [6, 60, 3_000])
def test_signatures_estimate_jaccard_similarity(size):
    minhash = MinHashConfig()
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(400):
        hashes = rng.integers(0, 2**64, size, np.uint64)
        left = np.sort(hashes[size // 6 :])
        right = np.sort(hashes[: -size // 6])
        assert set(minhash.signature(left)) <= set(left)
        estimates.append((minhash.signature(left) == minhash.signature(right)).mean())
    assert np.mean(estimates) == pytest.approx(2 / 3, abs=0.01)
    assert np.std(estimates) < 0.07


@pytest.mark.parametrize("crowd", [3, 512])
def test_groups_match_brute_force(large, crowd):
    rng = Random(2)
    base = generate_text(rng, 200)
    # Enough variants fall below the threshold that the bucket needs several rounds of center selection.
    texts = [
        replace_random_words(rng, base, rng.randrange(1, 7)) for _ in range(240)
    ] + [base]
    chain = [generate_text(rng, 200)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 2))
    boundary_words = generate_text(rng, 104).split()
    texts += [
        *chain,
        *(" ".join(boundary_words[:size]) for size in (104, 89, 76)),
        " ".join(boundary_words[16:]),
    ]
    texts += [
        base.upper(),
        base.replace(" ", "\n"),
        "a b",
        "A  B",
        "a b c",
        "É",
        "é",
        "",
        "",
        None,
    ]
    rng.shuffle(texts)

    shingle_sets = [shingles(text) for text in texts]

    def is_near_duplicate(i: int, j: int) -> bool:
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return overlap > 0 and Fraction(
            overlap, len(shingle_sets[i] | shingle_sets[j])
        ) >= Fraction(85, 100)

    labels = brute_force_components(len(texts), is_near_duplicate)
    actual = near_duplicate_groups(
        documents(large, texts), MinHashConfig(0.85, crowd=crowd)
    )
    assert sorted(actual.collect()) == [
        (n, len(shingle_sets[n]), c, n == c) for n, c in enumerate(labels)
    ]


def test_row_io_scales_linearly_with_group_size(spark):
    rng = Random(3)
    base = generate_text(rng, 100)

    def measure_row_io(num_copies: int) -> int:
        # Each copy is a near-duplicate of the original, but rarely of another copy.
        texts = [replace_random_words(rng, base, 2) for _ in range(num_copies)] + [base]
        with work_of(spark) as metrics:
            assert (
                near_duplicate_groups(documents(spark, texts)).where("kept").count()
                == 1
            )
        return metrics.shuffled_rows + metrics.written_rows

    assert measure_row_io(2_000) < 12 * measure_row_io(200)


def test_shared_template_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    rng = Random(4)
    original_stars = minhash_module._stars
    comparison_counts = []
    template = generate_text(rng, 100)
    texts = [f"{template} {generate_text(rng, 20)}" for _ in range(1_500)]
    texts += [f"{text} again" for text in texts[:100]]

    def spy_on_stars(members, minhash):
        comparison_counts.append(
            members.where("is_centre").groupBy().sum("size").first()[0]
        )
        return original_stars(members, minhash)

    monkeypatch.setattr(minhash_module, "_stars", spy_on_stars)
    actual = near_duplicate_groups(documents(spark, texts), MinHashConfig(crowd=1))
    assert as_multiset(actual.where("NOT kept").select("component_id")) == as_multiset(
        zip(range(100))
    )
    assert sum(comparison_counts) < MinHashConfig().bands * len(texts)


def test_handles_edge_case_rows(spark):
    actual = near_duplicate_groups(make_edge_case_documents(spark, "kept"))
    assert as_multiset(actual) == as_multiset(
        (n, len(shingles(text)), n, True) for n, text in make_edge_case_rows()
    )
    deduplicated_rows = drop_near_duplicates(
        make_edge_case_documents(spark, "kept")
    ).collect()
    assert as_multiset(row[:2] for row in deduplicated_rows) == as_multiset(
        set(make_edge_case_rows())
    )
    assert preserves_extra_columns(deduplicated_rows) and {
        row.kept for row in deduplicated_rows
    } == {"own"}


def test_prefers_non_null_ids_and_does_not_merge_groups_on_shared_id(spark):
    docs = create_df(
        spark, DOCUMENT_SCHEMA, [(None, "a b"), (7, "a b"), (7, "c d"), (3, "c d")]
    )
    assert as_multiset(drop_near_duplicates(docs)) == as_multiset(
        [(7, "a b"), (3, "c d")]
    )


def test_hash_collision_does_not_merge_texts_with_null_ids(spark):
    texts = spark.range(400_000).selectExpr("md5(string(id)) AS text")
    by_hash = texts.selectExpr("text", "hash(text) AS short").groupBy("short")
    groups = by_hash.agg({"text": "collect_list"}).toDF("short", "texts")
    rows = [(None, text) for text in groups.where("size(texts) > 1").first().texts]
    assert as_multiset(
        drop_near_duplicates(create_df(spark, DOCUMENT_SCHEMA, rows))
    ) == as_multiset(rows)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
