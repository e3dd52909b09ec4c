"""Helpers for running NumPy code on Arrow batches in Spark tasks, in chunks of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Sized so that the working arrays for one chunk of text fit in a core's share of the CPU cache.
CHUNK_BYTES = 2**19


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF from `func(texts, *others)`, which maps Arrow arrays row by row.

    `func` receives about CHUNK_BYTES of whole texts per call. Each result is yielded immediately.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in chunk_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive row slices that each exceed CHUNK_BYTES by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES).tolist() or [0]
    return map(slice, starts, [*starts[1:], len(texts)])


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous segments to their start offsets plus the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open intervals. Adjacent intervals are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] >= max_stops[:-1]
    return starts[is_first], max_stops[np.roll(is_first, -1)]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )


def make_list_array(
    row_ids: np.ndarray, num_rows: int, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group `values` into `num_rows` lists by `row_ids`, which must be sorted ascending."""
    offsets = np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(values))


def make_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy binary array whose element i is `values[offsets[i]:offsets[i + 1]]`."""
    buffers = map(pa.py_buffer, [(offsets * values.itemsize).astype(np.int32), values])
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def rebatch_by_weight(
    batches: Iterator[pa.RecordBatch],
    weight_col: str,
    target_weight: int,
    key: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches whose `weight_col` values sum to about `target_weight`.

    Input batch boundaries are ignored. Consecutive rows with the same `key` stay in one batch.
    """
    buffer = []
    current_id = 0
    total_weight = 0
    last_key = None
    for batch in filter(len, batches):
        offsets = total_weight + lengths_to_offsets(batch[weight_col].to_numpy())
        keys = batch[key].to_numpy() if key else offsets[:-1]
        starts = run_starts(keys)
        group_ids = np.where(
            keys[starts] == last_key, current_id, offsets[starts] // target_weight
        )
        total_weight = offsets[-1]
        last_key = keys[-1]
        group_starts = run_starts(group_ids)
        bounds = pairwise([*starts[group_starts], len(batch)])
        for group_id, (start, stop) in zip(group_ids[group_starts], bounds):
            if group_id != current_id:
                group = pa.concat_batches(buffer)
                buffer = []
                current_id = group_id
                yield group
            buffer.append(batch.slice(start, stop - start))
    if buffer:
        group, buffer = pa.concat_batches(buffer), None
        yield group


def list_lengths(column: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
