"""Tests for word splitting and hashing, rebatching, and connected components."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerdock.llm.batches import rebatch_by_weight
from ledgerdock.llm.components import connected_components
from ledgerdock.llm.words import SequenceHashes, Words
from tests.llm.support import ascii_lower, brute_force_components, split_words
from tests.support import create_df

TEXTS = st.lists(st.none() | st.text("aaaaaAb\0é😀 \n\x1c", max_size=60), max_size=8)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_word_and_sequence_hashes_are_consistent_and_collision_free(texts):
    words = Words(pa.array(["not this one", *texts], pa.string())[1:])
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    flat_words = [word for doc_words in expected for word in doc_words]
    for length in (1, 3):
        _, starts, stops = words.windows(length, or_whole=True)
        hashes = SequenceHashes(words.hashes(lower=True)).of(starts, stops).tolist()
        sequences = [
            tuple(flat_words[start:stop]) for start, stop in zip(starts, stops)
        ]
        assert (
            len(set(hashes)) == len(set(sequences)) == len(set(zip(hashes, sequences)))
        )


def test_removing_words_preserves_surrounding_text():
    words = Words(pa.array(["a b\nc  d", None, "", "é f"]))
    actual = words.without(np.array([1, 4]), np.array([3, 5]))
    assert actual.to_pylist() == ["a   d", None, "", " f"]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9)), min_size=1),
    st.integers(1, 5),
)
def test_rebatching_keeps_keys_together_regardless_of_input_batch_size(
    rows, batch_size
):
    table = pa.table(dict(zip(["key", "weight"], zip(*sorted(rows)))))
    expected, actual = (
        [
            group["key"].to_pylist()
            for group in rebatch_by_weight(table.to_batches(size), "weight", 10, "key")
        ]
        for size in (None, batch_size)
    )
    assert expected == actual and sum(actual, []) == table["key"].to_pylist()
    assert all(
        keys[-1] < next_keys[0] and len(set(keys)) <= 10
        for keys, next_keys in pairwise(actual)
    )


def test_connected_components_merge_across_partitions(large):
    rng = Random(0)
    chain = rng.sample(range(120), 60)
    edges = {*pairwise(chain), *((199, leaf) for leaf in range(130, 190))}
    edges_df = create_df(large, "one bigint, other bigint", edges).repartition(6)
    actual = dict(connected_components(edges_df, links_per_task=25).collect())
    expected = brute_force_components(
        200, lambda *pair: pair in edges or pair[::-1] in edges
    )
    assert [actual.get(node, node) for node in range(200)] == expected
