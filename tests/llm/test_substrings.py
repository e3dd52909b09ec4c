"""Tests for the FM-index and repeated passage removal, checked against brute force."""

from __future__ import annotations

import pickle
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerdock.llm.batches import lengths_to_offsets
from ledgerdock.llm.fm_index import FMIndex, WaveletTree
from ledgerdock.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import as_multiset


def expected_deduplicated_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[offset:] for offset in range(window))))
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_positions = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def as_symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([int(digit) for digit in "".join(texts)], int), lengths_to_offsets(
        [*map(len, texts)]
    )


def test_wavelet_tree_rank_matches_prefix_counts():
    symbols = np.random.default_rng(0).integers(0, 11, 192)
    query_symbols, positions = np.divmod(np.arange(11 * 193), 193)
    expected = [
        (symbols[:position] == symbol).sum()
        for symbol, position in zip(query_symbols, positions)
    ]
    assert WaveletTree(symbols, 11).rank(query_symbols, positions).tolist() == expected


def test_fm_index_is_smaller_than_suffix_array_plus_text():
    symbols = np.random.default_rng(0).integers(1, 30_000, 120_000)
    index = FMIndex(symbols, np.arange(0, len(symbols) + 1, 60))
    assert len(pickle.dumps(index)) < 8 * len(symbols)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    indexed=st.lists(st.text("112", max_size=30), min_size=1, max_size=5),
    streamed=st.lists(st.text("11129", max_size=30), max_size=4),
    occurrences=st.integers(1, 3),
)
def test_matching_statistics_returns_longest_match_lengths(
    indexed, streamed, occurrences
):
    def count_occurrences(substring: str) -> int:
        return sum(
            text.startswith(substring, start)
            for text in indexed
            for start in range(len(text))
        )

    streamed += indexed
    expected = [
        sum(
            count_occurrences(text[start:stop]) >= occurrences
            for stop in range(start + 1, len(text) + 1)
        )
        for text in streamed
        for start in range(len(text))
    ]
    index = FMIndex(*as_symbols(indexed))
    min_occurrences = np.full(len(streamed), occurrences)
    assert (
        index.matching_statistics(*as_symbols(streamed), min_occurrences).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "shard_words"), [(35, 500_000), (35, 1_500), (3, 5_000)]
)
def test_repeated_passage_removal_matches_brute_force(large, window, shard_words):
    rng = Random(1)
    passage = generate_text(rng, 60)
    phrase = generate_text(rng, 20)
    exact_window = generate_text(rng, 35)
    too_short = generate_text(rng, 34)
    texts = [
        f"{generate_text(rng, 30)} {passage}\n{generate_text(rng, 30)}"
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 30)} {phrase} {generate_text(rng, 30)}" for _ in range(30)
    ]
    texts += [
        exact_window,
        f"A {exact_window.replace(' ', '\t ')} B",
        f"C {too_short} D",
        f"E {too_short} F",
    ]
    texts += [
        passage.upper(),
        "go " * 35,
        "on " * 36,
        "tick tock " * 99,
        generate_text(rng, 600, 2),
    ]
    texts.append(f"{(repeated_text := generate_text(rng, 40))} between {repeated_text}")
    rows = remove_repeated_passages(
        documents(large, texts), window, shard_words
    ).collect()
    rows.sort()
    assert [split_words(row.text) for row in rows] == expected_deduplicated_words(
        texts, window
    )
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(split_words(text))
            == row.n_removed + len(split_words(row.text))
        )
        assert row.n_removed == sum(
            span.stop - span.start for span in row.removed_spans
        )


def test_handles_edge_case_rows(spark):
    rows = remove_repeated_passages(
        make_edge_case_documents(spark, "n_words"), 35
    ).collect()
    expected = [
        (doc_id, "" if doc_id == 5 else text) for doc_id, text in make_edge_case_rows()
    ]
    assert as_multiset(row[:2] for row in rows) == as_multiset(expected)
    assert preserves_extra_columns(rows)
    assert sorted(row.n_words for row in rows) == sorted(
        len(split_words(t)) for _, t in make_edge_case_rows()
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
