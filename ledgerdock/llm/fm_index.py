"""An FM-index over symbol sequences, with vectorized batch queries.

See Ferragina and Manzini (2000) for backward search, Claude and Navarro (2012) for the wavelet
matrix, and Ohlebusch, Gog and Kügel (2010) for matching statistics by backward search.
"""

from __future__ import annotations

import numpy as np

from ledgerdock.llm.batches import lengths_to_offsets


class WaveletTree:
    """A pointerless wavelet tree (wavelet matrix) with one packed bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for shift in reversed(range(max(alphabet_size - 1, 1).bit_length())):
            is_set = (symbols >> shift & 1).astype(bool)
            padded = np.r_[is_set, np.zeros(64 - len(symbols) % 64, bool)]
            blocks = np.packbits(padded, bitorder="little").view("<u8")
            block_ranks = lengths_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append(
                (shift, blocks, block_ranks, len(symbols) - block_ranks[-1])
            )
            symbols = np.r_[symbols.compress(~is_set), symbols.compress(is_set)]
        self._leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, int)
        ).astype(np.int32)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position or positions."""
        return self._descend(symbols, positions) - self._leaves[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, blocks, block_ranks, zeros in self._levels:
            block = positions >> 6
            prefix_mask = (
                np.uint64(1) << (positions & 63).view(np.uint64)
            ) - np.uint64(1)
            ones = block_ranks[block] + np.bitwise_count(blocks[block] & prefix_mask)
            positions = (
                positions
                - ones
                + (symbols >> shift & 1) * (zeros + 2 * ones - positions)
            )
        return positions


class FMIndex:
    """An index of the sequences `symbols[offsets[i]:offsets[i + 1]]`. Symbols must be positive.

    Stores only the Burrows-Wheeler transform, in a wavelet tree, and the longest common prefix
    (LCP) array. The sequences and their suffix array are not retained. Matches never cross a
    sequence boundary.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        text = np.insert(symbols.astype(np.int32), offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._size = len(text)
        # The last symbol never occurs in the text and represents all out-of-vocabulary symbols.
        self._unknown = int(text.max(initial=0)) + 1
        self._smaller = lengths_to_offsets(
            np.bincount(text, minlength=self._unknown)
        ).astype(np.int32)
        self._transform = WaveletTree(text[suffix_array - 1], self._unknown + 1)
        self._shared = _MinSegmentTree(lcp)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the query sequences.

        A match for sequence i must occur at least `min_occurrences[i]` times in the index. All
        sequences are scanned right to left in lockstep. Each step either extends a match to the
        left by backward search or, if that fails, trims its right end just enough to widen the
        suffix array interval. This takes at most two steps per symbol.
        """
        symbols = np.minimum(symbols, self._unknown).astype(np.int64)
        match_lengths = np.zeros(len(symbols), np.int64)
        start, position = offsets[:-1], offsets[1:] - 1
        interval = np.repeat([[0], [self._size]], len(start), axis=1)
        length = np.zeros(len(start), np.int64)
        while (active := position >= start).any():
            start, position, min_occurrences, length, interval = (
                state.compress(active, axis=-1)
                for state in (start, position, min_occurrences, length, interval)
            )
            symbol = symbols[position]
            next_interval = self._smaller[symbol] + self._transform.rank(
                symbol, interval
            )
            can_extend = next_interval[1] - next_interval[0] >= min_occurrences
            needs_retry = ~can_extend & (length > 0)
            interval = np.where(can_extend, next_interval, interval)
            interval[:, needs_retry], length[needs_retry] = self._enclosing(
                *interval[:, needs_retry]
            )
            length += can_extend
            match_lengths[position] = length
            position -= ~needs_retry
        return match_lengths

    def _enclosing(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval and the length of its common prefix."""
        length = np.maximum(self._shared[low], self._shared[high])
        limit = np.maximum(length, 1)
        low = self._shared.nearest_below(low, limit, leftwards=True)
        high = self._shared.nearest_below(high, limit, leftwards=False)
        return np.where(length > 0, [low, high], [[0], [self._size]]), length


class _MinSegmentTree:
    """A segment tree for O(log n) nearest-smaller-value queries.

    The values must start and end with 0.
    """

    def __init__(self, values: np.ndarray):
        self._leaves = width = 1 << len(values).bit_length()
        self._nodes = np.zeros(2 * width, values.dtype)
        self._nodes[width : width + len(values)] = values
        while width := width // 2:
            children = self._nodes[2 * width : 4 * width]
            self._nodes[width : 2 * width] = np.minimum(children[0::2], children[1::2])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return self._nodes[positions + self._leaves]

    def nearest_below(
        self, starts: np.ndarray, limits: np.ndarray, leftwards: bool
    ) -> np.ndarray:
        """Find the first position from each start (inclusive) whose value is below its limit."""
        # Inverting the bits of the node indices mirrors the tree, so the same traversal goes left.
        mirror = -int(leftwards)
        node = (starts + self._leaves) ^ mirror
        active = np.arange(len(node))
        while (
            active := active[self._nodes[node[active] ^ mirror] >= limits[active]]
        ).size:
            next_node = node[active] + 1
            node[active] = next_node // (next_node & -next_node)
        active = np.arange(len(node))
        while (active := active[node[active] ^ mirror < self._leaves]).size:
            child = 2 * node[active]
            node[active] = child + (self._nodes[child ^ mirror] >= limits[active])
        return (node ^ mirror) - self._leaves


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the LCP of each suffix with its predecessor.

    Each 0 terminates a sequence and is treated as a unique symbol, so the number of doubling rounds
    depends only on the longest sequence. The LCP array has an extra trailing 0.
    """
    size, is_terminator = len(text), text == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator), text + np.int64(size))
    ranks = []
    while True:
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_new_key.all():
            break
        rank = np.empty(size, np.int32)
        rank[suffix_array] = np.cumsum(is_new_key)
        keys = rank.astype(np.int64) << 32 | np.roll(rank, -(2 ** len(ranks)))
        ranks.append(rank)
    lcp = np.zeros(max(size - 1, 0), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, np.r_[0, lcp, 0].astype(np.min_scalar_type(lcp.max(initial=0)))
