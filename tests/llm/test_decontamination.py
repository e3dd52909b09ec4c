"""Tests for benchmark contamination detection, checked against a brute-force search."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerdock.llm.decontamination import NgramIndex, decontaminate, find_contamination
from ledgerdock.llm.words import ALPHANUMERIC, Words
from tests.llm.support import (
    ascii_lower,
    documents,
    preserves_extra_columns,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import as_multiset, create_df

BENCHMARK_ITEM_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = split_normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_normalized_words(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    remaining_words = [
        word for position, word in enumerate(words) if position not in matched_positions
    ]
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        is_contaminated,
        remaining_words,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 250])
def test_contamination_matches_brute_force(large, broadcast_bytes):
    rng = Random(4)
    long_item = generate_text(rng, 40)
    single_ngram = generate_text(rng, 13)
    null_id_item = generate_text(rng, 15)
    items = [
        (2, long_item),
        (10, f"Intro, {long_item}"),
        (3, single_ngram),
        (3, single_ngram),
        (4, "Où est-il?"),
    ]
    items += [(None, null_id_item), (5, None), (6, "?!")]
    texts = [
        f"{generate_text(rng, 20)} {long_item.upper().replace(' ', ', ')} {generate_text(rng, 9)} {single_ngram}",
        f"{generate_text(rng, 247)} {single_ngram}",
        f"{generate_text(rng, 248)} {single_ngram}",
        " ".join(long_item.split()[:12]),
        " ".join(long_item.split()[12:24]),
        "où\nEST il, OÙ est il",
        null_id_item,
        "",
        None,
    ]
    benchmark = create_df(large, BENCHMARK_ITEM_SCHEMA, items)
    docs = documents(large, texts).coalesce(1)
    rows = find_contamination(
        docs, benchmark, cut=True, broadcast_bytes=broadcast_bytes
    ).collect()
    rows.sort()
    actual = [
        (r.n_words, r.n_hit, r.item_ids, r.contaminated, split_normalized_words(r.text))
        for r in rows
    ]
    assert actual == [expected_contamination(text, items) for text in texts]
    assert [row[3] for row in actual[1:3]] == [True, False]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda self, lower: np.ones(len(self.starts), np.uint64)
    )
    index = NgramIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), window=2
    )
    starts, stops, item_ids = index.find(Words(pa.array(["x y c d b"]), ALPHANUMERIC))
    assert (starts.tolist(), stops.tolist(), item_ids) == ([2], [4], {0: {"2"}})


def test_handles_edge_case_rows(spark):
    benchmark = create_df(
        spark, BENCHMARK_ITEM_SCHEMA, [(1, dict(make_edge_case_rows())[5])]
    )
    clean_rows = decontaminate(
        make_edge_case_documents(spark, "contaminated"), benchmark
    ).collect()
    assert as_multiset(row[:2] for row in clean_rows) == as_multiset(
        row for row in make_edge_case_rows() if row[0] != 5
    )
    assert preserves_extra_columns(clean_rows) and {
        row.contaminated for row in clean_rows
    } == {"own"}


def test_handles_empty_input(spark):
    empty_benchmark = create_df(spark, BENCHMARK_ITEM_SCHEMA, [])
    assert decontaminate(documents(spark, ["a"]), empty_benchmark).collect() == [
        (0, "a")
    ]
    assert (
        decontaminate(
            documents(spark, []), create_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )
