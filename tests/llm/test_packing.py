"""Tests for tokenization and sequence packing, using round trips and a naive first-fit reference."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerdock.llm.jobs import DOCUMENTS, VOCABULARY, packed_pieces
from ledgerdock.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from ledgerdock.llm.tokenizing import CachingTokenizer
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import as_multiset, create_df, get_sample_data_dir


def tokenizer_path(name: str = VOCABULARY) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return (doc_id, start, token ids, doc_tokens) for each piece, using the uncached tokenizer."""
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    return [
        (doc_id, start, ids[start : start + capacity], len(ids))
        for (doc_id, _), ids in zip(
            rows, (encoding.ids + [1] for encoding in encodings)
        )
        for start in range(0, len(ids), capacity)
    ]


def get_token_ids(piece) -> list[int]:
    return np.frombuffer(piece.ids, "<u4").tolist()


def sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] <= capacity - piece.length
        lengths[piece.sequence_id] += piece.length
    return lengths


@pytest.mark.parametrize("items", [0, 1, 2, 300])
def test_first_fit_decreasing_matches_linear_scan(items):
    sizes = np.random.default_rng(items).integers(1, 101, items)
    bin_loads, expected = [0] * items, {}
    for item in sorted(range(items), key=lambda item: -sizes[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + sizes[item] <= 100
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert dict(enumerate(zip(*first_fit_decreasing(sizes, 100)))) == expected


@pytest.mark.parametrize("name", [VOCABULARY, "byte_bpe_50k.json"])
def test_caching_tokenizer_matches_uncached_tokenizer(name):
    rng = Random(7)
    fragments = [
        *"aAeEsStIK.,!?'#)<|19 \n\t\x0b\x1c\x85\xa0́̇İΣß東😀",
        "'ll",
        "the",
        "  ",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = CachingTokenizer(tokenizer, cached_words=500)
    assert encoder.is_wordwise == (name == VOCABULARY)
    for extra_text in ["", "", "a<|endoftext|>b", "<|ENDOFTEXT|>"] * 5:
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
        ]
        ids, offsets = encoder.encode(pa.array(texts := [*texts, extra_text]))
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            e.ids for e in expected
        ]


def test_packs_all_sample_tokens_with_minimal_padding(spark):
    rows = (
        DOCUMENTS.read(spark, get_sample_data_dir("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    pieces = packed_pieces(spark, get_sample_data_dir("sf0.01")).collect()
    assert as_multiset(piece[:5] for piece in pieces) == as_multiset(
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), doc_tokens)
        for doc_id, start, ids, doc_tokens in expected_pieces(rows, 2048)
    )
    lengths = sequence_lengths(pieces, 2048)
    assert sum(lengths.values()) > 0.99 * 2048 * len(lengths)


def test_handles_edge_case_rows_in_small_groups(spark):
    docs = make_edge_case_documents(spark, "ids", "offset")
    packed_df = pack_documents(
        docs, tokenizer_path(), 1, capacity=100, group_tokens=20_000
    )
    pieces = packed_df.collect()
    actual = as_multiset(
        (piece.doc_id, piece.start, get_token_ids(piece), piece.doc_tokens)
        for piece in pieces
    )
    assert actual == as_multiset(expected_pieces(make_edge_case_rows(), 100))
    repacked_df = pack_documents(
        docs.repartition(2), tokenizer_path(), 1, capacity=100, group_tokens=20_000
    )
    assert as_multiset(repacked_df) == as_multiset(pieces)

    lengths = sequence_lengths(pieces, 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, -1, 100).collect()
    }
    for piece in pieces:
        ids_from_offset = sequences[piece.sequence_id].input_ids[piece.offset :]
        assert ids_from_offset[: piece.length] == get_token_ids(piece)
    for sequence_id, length in lengths.items():
        padding = 0 if length.bit_count() == 1 else 100 - length
        assert sequences[sequence_id].input_ids[length:] == [-1] * padding
        assert sum(sequences[sequence_id].piece_lengths) == length


def test_heavily_duplicated_row_does_not_cause_task_skew(large):
    rows = [(None, "the same old words")] * 9_000 + [
        (None, None),
        (None, "other words"),
    ]
    rows += [(n, f"text number {n}") for n in range(500)]
    docs = create_df(large, DOCUMENT_SCHEMA, rows)
    pieces = pack_documents(
        docs, tokenizer_path(), 1, capacity=100, group_tokens=10_000
    ).collect()
    actual = as_multiset(
        (piece.doc_id, piece.start, get_token_ids(piece), piece.doc_tokens)
        for piece in pieces
    )
    assert actual == as_multiset(expected_pieces(rows, 100))
    sequence_lengths(pieces, 100)
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(rows) / 5
    )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, []), tokenizer_path(), 1).collect() == []
