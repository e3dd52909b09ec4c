"""Text tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from ledgerdock.llm.batches import (
    make_binary_array,
    lengths_to_offsets,
    concat_ranges,
    broadcast_with_code,
    text_udf,
)
from ledgerdock.llm.words import Words, byte_class

# Little-endian uint32, which a training job can memory-map directly.
ID_TYPE = np.dtype("<u4")

_LETTERS = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[.,;:!?#$%&*)]")

# The word cache is only used if whole-text and per-word encoding give the same ids for this text.
_PROBE_TEXT = (
    " The  QUICK fox's den,\tisn't (so) Far.\n\nE.g. 3.14;x:y A1b2! don't?'s a.'ll Über\r\n"
    "Straße ́e ΟΔΟΣ. 東京 Tower\x0bend### 😀 "
)


def token_ids(
    spark: SparkSession, text: Column | str, tokenizer_file: str, end_id: int
) -> Column:
    """Tokenize each text without adding special tokens, then append `end_id`.

    Returns a binary column of packed ID_TYPE values. Null is treated as an empty text. The
    tokenizer file is read on the driver and broadcast.
    """
    encoder = broadcast_with_code(
        spark,
        CachingTokenizer(Tokenizer.from_str(Path(tokenizer_file).read_text("utf-8"))),
    )

    def encode(texts: pa.Array) -> pa.BinaryArray:
        # Each task has one core, but by default the library starts a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, offsets = encoder.value.encode(texts)
        return make_binary_array(
            offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
        )

    return text_udf(encode, "binary")(text)


class CachingTokenizer:
    """A tokenizer wrapper that caches the token ids of about `cached_words` words.

    Cached encoding is several times faster, and gives the same ids if the tokenizer ignores case
    and whitespace and never merges a letter with following punctuation. It falls back to
    whole-text encoding for other tokenizers, and for any batch that contains a special token.
    """

    def __init__(self, tokenizer: Tokenizer, cached_words: int = 1_000_000):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._capacity = cached_words
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._special = "|".join(re.escape(token.content) for token in added_tokens)
        self._forget()
        self.is_wordwise = np.array_equal(
            self._word_by_word(pa.array([_PROBE_TEXT]))[0],
            self._whole([_PROBE_TEXT])[0],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        texts = texts.fill_null("")
        if self.is_wordwise and not self._has_special_token(texts):
            return self._word_by_word(texts)
        return self._whole(texts.to_pylist())

    def _has_special_token(self, texts: pa.Array) -> bool:
        matches = pc.match_substring_regex(texts, self._special, ignore_case=True)
        return bool(self._special and matches.true_count)

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > self._capacity:
            self._forget()
        words = Words(pc.ascii_lower(texts))
        words.split_between(_LETTERS, _PUNCTUATION)
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))

        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries[positions]
        misses = np.flatnonzero(self._hashes[positions] != hashes)
        ids, offsets = self._whole(
            words.passages(word_indices[misses], word_indices[misses] + 1).to_pylist()
        )
        entries[misses] = (len(self._ids) + offsets[:-1]) << 32 | np.diff(offsets)
        self._ids.resize(len(self._ids) + len(ids), refcheck=False)
        self._ids[len(self._ids) - len(ids) :] = ids
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])

        starts, lengths = np.divmod(entries, 2**32)
        starts = starts[inverse]
        lengths = lengths[inverse]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.first],
        )

    def _forget(self) -> None:
        # Each entry packs a word's token offset and count. A sentinel hash keeps lookups in bounds.
        self._hashes, self._entries = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int64
        )
        self._ids = np.empty(0, ID_TYPE)

    def __reduce__(self):
        return CachingTokenizer, (self._tokenizer, self._capacity)
