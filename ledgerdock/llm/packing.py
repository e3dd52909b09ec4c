"""Pack tokenized documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. Documents are randomly assigned to groups, and
each group is packed independently with first-fit decreasing, which also mixes the sources.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import (
    make_binary_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_weight,
)
from ledgerdock.llm.tokenizing import ID_TYPE, token_ids
from ledgerdock.operators.skew import find_hot_keys

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
_PIECES_PER_BATCH = 256

# Partitions target this many bytes of text per group token, so most hold a single group.
_BYTES_PER_TOKEN = 2

# Heavily duplicated rows are distributed across the tokenizing tasks in chunks of this size.
_COPIES_PER_RUN = 4096


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    group_tokens: int = 4_000_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document piece.

    The columns are the document id, start, length, doc_tokens, sequence_id, offset and ids.
    Each document is encoded as its token ids followed by `eos_id`. A piece holds `length` tokens
    from position `start`, as little-endian uint32 values, and is placed at `offset` in its
    sequence. Every token is in exactly one piece, and a sequence has at most `capacity` tokens
    and no gaps. Sequence ids are unique but not consecutive.

    A task holds one group of about `group_tokens` tokens at a time. Packing is deterministic for
    a given input and `seed`. Null or empty text is encoded as just `eos_id`. Duplicate rows, null
    ids and texts of any length are all packed. Other columns are ignored, and empty input returns
    no rows.
    """
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length(text_col)) + 1)).first()[0] or 1
    )
    num_partitions = math.ceil(total_bytes / (_BYTES_PER_TOKEN * group_tokens))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    tokenized = _assign_shuffle_keys(texts, seed, num_partitions).select(
        "lot",
        "id",
        token_ids(docs.sparkSession, "text", tokenizer_file, eos_id).alias("ids"),
    )
    pack_partition = partial(_pack_groups, capacity=capacity, group_tokens=group_tokens)
    return (
        tokenized.repartition(num_partitions, "lot")
        .sortWithinPartitions("lot")
        .withColumn("tokens", F.expr(f"length(ids) div {ID_TYPE.itemsize}"))
        .mapInArrow(
            pack_partition,
            f"id {tokenized.schema['id'].dataType.simpleString()}, {_PIECE_SCHEMA}",
        )
        .withColumnRenamed("id", id_col)
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble the output of `pack_documents` into one row per sequence.

    The columns are sequence_id, input_ids and piece_lengths. A sequence is padded to `capacity`
    unless its length is a power of two. `piece_lengths` gives the attention mask boundaries.
    """
    pieces = pieces.withColumn(
        "ids", F.arrow_udf(_decode_token_ids, "array<int>")("ids")
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("used")
    )
    pad_length = F.when(F.bit_count("used") == 1, 0).otherwise(capacity - F.col("used"))
    ids = F.concat(F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length))
    return sequences.select(
        "sequence_id",
        ids.alias("input_ids"),
        F.col("pieces.length").alias("piece_lengths"),
    )


class TournamentTree:
    """Tracks the free space in each bin. Each internal node holds the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, and return the bin index and offset."""
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while (node := node // 2) and free_space[node] > (
            max_free := max(free_space[2 * node : 2 * node + 2])
        ):
            free_space[node] = max_free
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    placements = np.empty((len(sizes), 2), np.int64)
    for index in np.argsort(-sizes, kind="stable").tolist():
        placements[index] = tree.place(int(sizes[index]))
    return placements[:, 0], placements[:, 1]


def _assign_shuffle_keys(texts: DataFrame, seed: int, num_partitions: int) -> DataFrame:
    """Add `lot`, a shuffle key that determines a row's group and is stable across task retries.

    Identical rows would all hash to the same key. To avoid skew, rows with hot ids are aggregated
    into counts and then expanded again, with each copy's index as a salt.
    """
    shuffle_key = F.xxhash64("id", "text", F.lit(seed))
    if (is_hot := find_hot_keys(texts, ["id"])) is None:
        return texts.withColumn("lot", shuffle_key)
    salted_rows = (
        texts.where(is_hot)
        .groupBy("id", "text")
        .agg(F.count("*").alias("copies"))
        .selectExpr("*", f"explode(sequence(0, copies - 1, {_COPIES_PER_RUN})) AS run")
        .repartition(num_partitions, shuffle_key, "run")
        .selectExpr(
            "*",
            f"explode(sequence(run, least(run + {_COPIES_PER_RUN}, copies) - 1)) AS n",
        )
        .select("id", "text", F.xxhash64(shuffle_key, "n").alias("lot"))
    )
    return texts.where(~is_hot).withColumn("lot", shuffle_key).union(salted_rows)


def _pack_groups(
    batches: Iterator[pa.RecordBatch], capacity: int, group_tokens: int
) -> Iterator[pa.RecordBatch]:
    next_sequence_id = TaskContext.get().partitionId() << 32
    for group in rebatch_by_weight(batches, "tokens", group_tokens):
        token_counts = group["tokens"].to_numpy()
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(group)), piece_counts)
        starts = capacity * concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_indices] - starts, capacity)
        bins, offsets = first_fit_decreasing(lengths, capacity)
        packed = pa.record_batch(
            {
                "id": group["id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "sequence_id": next_sequence_id + bins,
                "offset": offsets,
                "ids": make_binary_array(
                    lengths_to_offsets(lengths), _numbers(group["ids"])
                ),
            }
        )
        for batch_start in range(0, len(packed), _PIECES_PER_BATCH):
            yield packed.slice(batch_start, _PIECES_PER_BATCH)
        next_sequence_id += int(bins.max()) + 1


def _numbers(ids: pa.BinaryArray) -> np.ndarray:
    """Return the token ids of all rows as one flat array, in row order."""
    _, offsets, data = (ids := ids.cast(pa.binary())).buffers()
    start, stop = np.frombuffer(offsets, np.int32)[[ids.offset, ids.offset + len(ids)]]
    return np.frombuffer(data, np.uint8)[start:stop].view(ID_TYPE)


def _decode_token_ids(ids: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), _numbers(ids).astype(np.int32)
    )
