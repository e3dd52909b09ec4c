"""Vectorized splitting of texts into word byte ranges, with word and n-gram hashing."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerdock.llm.batches import (
    list_lengths,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)

# Half-open ranges of zero-based word indices within a text.
SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps matching bytes to 1 and all others to 0."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Byte classes that define a word. Both include every byte of non-ASCII characters.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """The words in a batch of texts, indexed across the whole batch. A null text has no words.

    Word i is `data[starts[i]:ends[i]]`, and text t contains words `first[t]:first[t + 1]`.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_SPACE):
        self.texts = texts
        # Append a space to each text so words cannot merge across text boundaries.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        _, offsets, data = padded.buffers()
        self.offsets = np.frombuffer(offsets, np.int32, len(texts) + 1).astype(np.int64)
        self.data = data.slice(0, self.offsets[-1]).to_pybytes()
        boundaries = np.flatnonzero(np.diff(self.flags(word_bytes), prepend=False))
        self._set_words(boundaries[0::2].copy(), boundaries[1::2].copy())

    def _set_words(self, starts: np.ndarray, ends: np.ndarray) -> None:
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, self.offsets)
        self.counts = np.diff(self.first)

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `data` that belong to `byte_class`."""
        return np.frombuffer(self.data.translate(byte_class), bool)

    def split_between(self, left: bytes, right: bytes) -> None:
        """Split words wherever a byte in class `left` is followed by a byte in class `right`."""
        split_points = np.flatnonzero(self.flags(left)[:-1] & self.flags(right)[1:]) + 1
        self._set_words(
            np.sort(np.r_[self.starts, split_points]),
            np.sort(np.r_[self.ends, split_points]),
        )

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def windows(self, length: int, or_whole: bool = False) -> tuple[np.ndarray, ...]:
        """Return the text index, start and stop of every `length`-word window within a text.

        With `or_whole`, a text with at least one but fewer than `length` words is one window.
        """
        counts = np.maximum(self.counts - length + 1, (self.counts > 0) & or_whole)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        starts = concat_ranges(self.first[:-1], counts)
        return (
            text_indices,
            starts,
            starts + np.repeat(np.minimum(self.counts, length), counts),
        )

    def hashes(self, lower: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each full word, ignoring ASCII case if `lower` is set."""
        data = (self.data.lower() if lower else self.data) + bytes(8)
        uint64_view = np.ndarray(len(self.data), "<u8", data, strides=(1,))

        def hash_block(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            content = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(content + remaining.view(np.uint64) * np.uint64(_GOLDEN_RATIO))

        lengths = self.ends - self.starts
        hashes = hash_block(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(1, n_tail_blocks)
        tail_hashes = hash_block(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1])
        )
        return hashes

    def passages(self, starts: np.ndarray, stops: np.ndarray) -> pa.StringArray:
        """Return the text of each word range, including the separators between its words."""
        lengths = self.ends[stops - 1] - self.starts[starts]
        content = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[starts], lengths)
        ]
        return _make_string_array(lengths_to_offsets(lengths), content)

    def without(self, starts: np.ndarray, stops: np.ndarray) -> pa.StringArray:
        """Return the texts with the given sorted, disjoint word ranges removed. Nulls stay null."""
        byte_indices = concat_ranges(
            self.starts[starts], self.ends[stops - 1] - self.starts[starts]
        )
        removed = np.sort(np.r_[byte_indices, self.offsets[1:] - 1])
        content = np.delete(np.frombuffer(self.data, np.uint8), removed)
        cleaned_texts = _make_string_array(
            self.offsets - np.searchsorted(removed, self.offsets), content
        )
        return pc.if_else(self.texts.is_valid(), cleaned_texts, None)

    def to_spans(self, starts: np.ndarray, stops: np.ndarray) -> pa.ListArray:
        """Convert sorted batch-level word ranges to a per-text SPANS_TYPE column."""
        text_indices = self.owners(starts)
        spans = make_struct_array(
            start=starts - self.first[text_indices],
            stop=stops - self.first[text_indices],
        )
        return make_list_array(text_indices, len(self.texts), spans)

    def from_spans(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert a SPANS_TYPE column to batch-level word ranges. Nulls produce no ranges."""
        word_offsets = np.repeat(self.first[:-1], list_lengths(column))
        spans = column.flatten()
        return (
            word_offsets + spans.field("start").to_numpy(),
            word_offsets + spans.field("stop").to_numpy(),
        )

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count the words of each text that fall in the given sorted, disjoint ranges."""
        return np.diff(
            lengths_to_offsets(stops - starts)[np.searchsorted(starts, self.first)]
        )


class SequenceHashes:
    """A polynomial rolling hash that uses prefix sums to hash any word range in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(word_hashes * _powers(_GOLDEN_RATIO, count), out=self._sums[1:])
        self._shifts = _powers(pow(_GOLDEN_RATIO, -1, 2**64), count)

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Hash each word range. Identical sequences have the same hash in any text or position."""
        return mix64((self._sums[stops] - self._sums[starts]) * self._shifts[starts])

    def sliding(self, length: int) -> np.ndarray:
        """Hash every n-gram of `length` words, including those that cross text boundaries."""
        count = max(len(self._shifts) - length + 1, 0)
        return self.of(slice(0, count), slice(length, length + count))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _make_string_array(offsets: np.ndarray, content: np.ndarray) -> pa.StringArray:
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)
