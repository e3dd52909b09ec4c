"""Exact substring deduplication across a corpus, with one FM-index per shard.

Querying every shard's index with every document would take quadratic time, so the corpus is
sharded by content. The anchor (minimizer) of a window of words is the minimum hash of its
n-grams; identical windows have the same anchor. Each document is split into overlapping passages
whose windows share an anchor, which determines the only shard that can contain their matches:

1. Hash all passages in one scan, and drop those whose anchor occurs only once.
2. Count identical passages, and send one copy of the text to the anchor's shard.
3. Build an FM-index per shard, query it with the shard's passages, and emit the intervals
   whose matching statistics reach the window length.
4. Join the intervals back to all occurrences of their passages.

Skewed anchors with too much text for one shard, such as a phrase found in a third of all
documents, are split by rerunning these steps on their passages with whole windows as anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import (
    list_lengths,
    make_list_array,
    merge_intervals,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_weight,
    run_starts,
    make_struct_array,
    text_udf,
)
from ledgerdock.llm.fm_index import FMIndex
from ledgerdock.llm.rows import (
    shuffle_hash_join,
    evaluate_once,
    update_documents,
    row_key,
    store,
)
from ledgerdock.llm.words import SPANS_TYPE, SequenceHashes, Words, mix64
from ledgerdock.operators.skew import join_lookup

_PASSAGES_TYPE = "array<struct<start: int, length: int, anchor: bigint, digest: bigint, anchors: int>>"
_REMOVAL_RESULT_TYPE = f"struct<text: string, n_words: bigint, n_removed: bigint, removed_spans: {SPANS_TYPE}>"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    shard_words: int = 500_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages from the texts, and add n_words, n_removed and removed_spans.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if
    it is part of `window` consecutive words that also occur elsewhere in the input, including the
    same document. All occurrences are removed, so duplicate rows are both emptied. Whitespace
    around a removed span is preserved. Texts that are null, empty or shorter than a window are
    unchanged. Empty input returns no rows, and the added columns overwrite any of the same name.

    `shard_words` is the number of words per index; building one takes about 200 bytes per word.
    It does not affect the result. Passages are considered equal if their 128-bit hashes match.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key = row_key(id_col, text_col)
    texts = docs.select(
        key.alias("key"), F.col(text_col).alias("text"), F.lit(1).alias("copies")
    )
    spans = _find_repeated_spans(
        texts, window, min(window, max(window // 4, 8)), shard_words
    )
    spans_by_key = spans.toDF("key", "fact")

    def build_output(result: Column) -> Column:
        stats_cols = [
            result[name].alias(name)
            for name in ("n_words", "n_removed", "removed_spans")
        ]
        return F.struct(result.text.alias(text_col), *stats_cols)

    remove_udf = text_udf(_remove_spans, _REMOVAL_RESULT_TYPE)
    return update_documents(
        docs,
        key,
        spans_by_key,
        lambda doc_spans: evaluate_once(remove_udf(text_col, doc_spans), build_output),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return key and spans for rows of `texts` (key, text, copies) with repeats; spans may overlap."""
    occurrences = _find_candidate_repeats(texts, window, anchor_words)
    passages = _distinct_passages(texts, occurrences)
    anchor_sizes = passages.groupBy("anchor").agg(
        F.sum("length").alias("words"), F.count("*").alias("n")
    )
    skewed_anchors = anchor_sizes.where(
        (F.col("words") > shard_words // 4) & (F.col("n") > 1)
    )
    skewed_anchors = store(skewed_anchors.select("anchor"), "crowded_anchors")
    if anchor_words == window or skewed_anchors.isEmpty():
        matches = _search_shards(passages, window, shard_words)
    else:
        skewed = join_lookup(passages, skewed_anchors, ["anchor"], "left_semi")
        skewed = skewed.select(
            F.struct("anchor", "digest").alias("key"), "text", "copies"
        )
        skewed_matches = _find_repeated_spans(
            skewed, window, window, shard_words
        ).select("key.*", "spans")
        non_skewed = join_lookup(passages, skewed_anchors, ["anchor"], "left_anti")
        matches = _search_shards(non_skewed, window, shard_words).unionByName(
            skewed_matches
        )
    spans = (
        join_lookup(occurrences, matches, ["anchor", "digest"])
        .select("key", F.col("start").alias("offset"), F.inline("spans"))
        .selectExpr("key", "offset + start AS start", "offset + stop AS stop")
    )
    distinct_spans = F.collect_set(F.struct("start", "stop")).alias("spans")
    return store(spans.groupBy("key").agg(distinct_spans), "spans")


def _find_candidate_repeats(
    texts: DataFrame, window: int, anchor_words: int
) -> DataFrame:
    """Return the occurrences of passages whose anchor appears more than once in the corpus."""
    split_udf = text_udf(
        partial(_split_into_passages, window=window, length=anchor_words),
        _PASSAGES_TYPE,
    )
    passages = texts.select("key", "copies", split_udf("text").alias("passages"))
    passages = store(
        passages.select("key", "copies", F.inline("passages")), "passage_hashes"
    )
    anchor_counts = passages.groupBy("anchor").agg(
        F.sum(F.col("anchors") * F.col("copies")).alias("n")
    )
    repeated_anchors = store(
        anchor_counts.where("n > 1").select("anchor"), "repeated_anchors"
    )
    return store(
        join_lookup(
            passages.drop("anchors"), repeated_anchors, ["anchor"], "left_semi"
        ),
        "repeats",
    )


def _distinct_passages(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return anchor, digest, copies, length and text for each distinct passage."""
    distinct = occurrences.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("key", "start", "length")).alias("first"),
    )
    stop = (F.col("first.start") + F.col("first.length")).alias("stop")
    passage = F.struct(
        "anchor", "digest", "copies", "first.length", "first.start", stop
    )
    passages_by_key = distinct.groupBy("first.key").agg(
        F.collect_list(passage).alias("wanted")
    )
    extract_udf = text_udf(_extract_span_texts, "array<string>")
    passage_texts = (
        shuffle_hash_join(texts.drop("copies"), passages_by_key)
        .select("wanted", extract_udf("text", "wanted").alias("text"))
        .select(F.inline(F.arrays_zip("wanted", "text")))
        .select(
            "wanted.anchor", "wanted.digest", "wanted.copies", "wanted.length", "text"
        )
    )
    # Deduplicate, because duplicate input rows with the same id each emit the passage.
    return store(passage_texts.distinct(), "passages")


def _search_shards(passages: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return anchor, digest and spans for the passages that contain repeated windows."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in rebatch_by_weight(batches, "length", shard_words, key="anchor"):
            yield _search_shard(shard, window)

    by_anchor = passages.repartition("anchor").sortWithinPartitions("anchor")
    matches = by_anchor.mapInArrow(
        search_partition, f"anchor bigint, digest bigint, spans {SPANS_TYPE}"
    )
    return store(matches, "matches")


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = pc.ascii_split_whitespace(shard["text"])
    offsets = lengths_to_offsets(list_lengths(words))
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    # A passage always matches itself, which only counts as a repeat if it has multiple copies.
    min_occurrences = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, min_occurrences
    )
    starts = np.flatnonzero(match_lengths >= window)
    starts, stops = merge_intervals(starts, starts + match_lengths[starts])
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    spans = make_struct_array(
        start=starts - offsets[row_indices], stop=stops - offsets[row_indices]
    )
    passage_keys = shard.select(["anchor", "digest"])
    return passage_keys.append_column(
        "spans", make_list_array(row_indices, len(shard), spans)
    ).take(np.unique(row_indices))


def _split_into_passages(texts: pa.Array, window: int, length: int) -> pa.ListArray:
    """Split texts into passages with `length`-word anchors; each window is in exactly one passage.

    The `anchors` field is the number of times the anchor occurs in the passage.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    ngram_hashes = SequenceHashes(word_hashes).sliding(length)
    ngrams_per_window = window - length + 1
    text_indices, starts, _ = words.windows(window)
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]

    # Periodic text can keep the same anchor indefinitely, so split long runs at fixed intervals.
    run_offsets = run_starts(text_indices, anchors)
    passages_per_run = -(-np.diff(run_offsets, append=len(starts)) // ngrams_per_window)
    first_windows = np.repeat(
        run_offsets, passages_per_run
    ) + ngrams_per_window * concat_ranges(0, passages_per_run)
    lengths = np.diff(first_windows, append=len(starts)) + window - 1
    text_indices = text_indices[first_windows]
    starts = starts[first_windows]
    anchors = anchors[first_windows]

    ngram_counts = lengths - length + 1
    is_anchor = ngram_hashes[concat_ranges(starts, ngram_counts)] == np.repeat(
        anchors, ngram_counts
    )
    passages = make_struct_array(
        start=(starts - words.first[text_indices]).astype(np.int32),
        length=lengths.astype(np.int32),
        anchor=anchors.view(np.int64),
        digest=SequenceHashes(mix64(word_hashes))
        .of(starts, starts + lengths)
        .view(np.int64),
        anchors=np.add.reduceat(
            is_anchor, lengths_to_offsets(ngram_counts)[:-1], dtype=np.int32
        ),
    )
    return make_list_array(text_indices, len(texts), passages)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_span_texts(texts: pa.Array, spans: pa.ListArray) -> pa.ListArray:
    words = Words(texts)
    offsets = lengths_to_offsets(list_lengths(spans)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, words.passages(*words.from_spans(spans)))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words(texts)
    removed = merge_intervals(*words.from_spans(spans))
    return make_struct_array(
        text=words.without(*removed),
        n_words=words.counts,
        n_removed=words.covered(*removed),
        removed_spans=words.to_spans(*removed),
    )
