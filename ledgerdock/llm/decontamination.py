"""Detect benchmark contamination in training data and remove the affected passages or documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to
Z lowercased. The benchmark's n-gram hashes are broadcast, every document n-gram is looked up, and
each hash match is verified against the actual words. Documents are not shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import (
    merge_intervals,
    broadcast_with_code,
    make_struct_array,
    text_udf,
)
from ledgerdock.llm.rows import (
    evaluate_once,
    update_documents,
    row_key,
    store,
    with_struct_fields,
)
from ledgerdock.llm.words import ALPHANUMERIC, SPANS_TYPE, SequenceHashes, Words

_HITS_TYPE = f"struct<hit_spans: {SPANS_TYPE}, item_ids: array<string>>"
_FINDINGS_TYPE = (
    f"struct<n_words: bigint, n_hit: bigint, hit_spans: {SPANS_TYPE}, item_ids: array<string>, "
    "text: string>"
)


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    cut: bool = False,
    broadcast_bytes: int = 8 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add n_words, n_hit, hit_spans, item_ids and contaminated columns to the documents.

    `benchmark_df` has item_id and text columns. Items are indexed as n-grams of `window` words;
    a shorter item is a single n-gram. A document word is a hit if it is part of a matching
    n-gram. hit_spans holds the ranges of those words, and item_ids the matched items, sorted as
    strings. A document is contaminated if it has hits covering at least `min_percent` percent of
    its words. With `cut`, hit spans are removed from the text; counts still describe the input.

    A benchmark with more than `broadcast_bytes` of text is split into shards of about that size,
    with one scan per shard and the same result. An index is about five times the size of its text.

    Null and empty texts in either input have no words and are left unchanged. Items with a null
    ID produce hits but are not listed. Items that share an ID are listed once. Duplicate documents
    get identical results, texts are never truncated, and an empty benchmark matches nothing. The
    added columns replace existing columns of the same name.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    )
    total_bytes = items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / broadcast_bytes), 1)
    null_hits = F.lit(None).cast(_HITS_TYPE)

    def broadcast_index(shard: int) -> Broadcast:
        shard_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).distinct()
        return broadcast_with_code(
            docs_df.sparkSession, NgramIndex(shard_df.toArrow(), window)
        )

    def find_shard_hits(shard: int) -> DataFrame:
        index = broadcast_index(shard)
        findings = _make_search_udf(index, cut=False)(text_col, null_hits).alias(
            "found"
        )
        hits_df = docs_df.select(
            row_key(id_col, text_col).alias("key"), findings
        ).where("found.n_hit > 0")
        hits_df = store(
            hits_df.select("key", "found.hit_spans", "found.item_ids").distinct(),
            "hits",
        )
        index.unpersist()
        return hits_df

    shard_hits = [find_shard_hits(shard) for shard in range(1, num_shards)]
    search_udf = _make_search_udf(broadcast_index(0), cut)

    def build_findings(prior_hits: Column) -> Column:
        findings = search_udf(text_col, prior_hits)
        return evaluate_once(
            findings, lambda c: _flag_contamination(c, min_percent, cut, text_col)
        )

    if not shard_hits:
        return with_struct_fields(docs_df, build_findings(null_hits))
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("hit_spans", "item_ids")
    ]
    prior_hits_df = (
        reduce(DataFrame.union, shard_hits)
        .groupBy("key")
        .agg(F.struct(*agg_exprs).alias("fact"))
    )
    return update_documents(
        docs_df, row_key(id_col, text_col), prior_hits_df, build_findings
    )


def decontaminate(docs_df: DataFrame, benchmark_df: DataFrame, **options) -> DataFrame:
    """Filter out contaminated documents, returning only the input columns.

    `options` are passed to `find_contamination`; `cut=True` also removes hit spans from the
    documents that fall below the contamination threshold.
    """
    finding_cols = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    temp_names = {
        c: f"{c} (input)" for c in docs_df.columns if c.lower() in finding_cols
    }
    flagged_df = find_contamination(
        docs_df.withColumnsRenamed(temp_names), benchmark_df, **options
    )
    return (
        flagged_df.where(~F.col("contaminated"))
        .drop(*finding_cols)
        .toDF(*docs_df.columns)
    )


class NgramIndex:
    """Hash index of benchmark n-grams that retains the source text to verify matches."""

    _WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        row_ids, starts, stops = words.windows(window, or_whole=True)
        hashes = SequenceHashes(words.hashes(lower=True)).of(starts, stops)
        order = np.argsort(hashes)
        self.lengths = np.unique(stops - starts).tolist()
        self.hashes = hashes[order]
        self.places = np.c_[row_ids, words.starts[starts], words.ends[stops - 1]][
            order
        ].astype("i4")
        self.item_ids = items["item_id"].to_pylist()
        self.data = words.data
        # Prefilter on the leading hash bits so that nearly all lookups skip the binary search.
        prefix_bits = min(max(len(hashes).bit_length() + 6, 16), 24)
        self.shift = 64 - prefix_bits
        self.occupied = np.zeros(2**prefix_bits, bool)
        self.occupied[hashes >> self.shift] = True

    def find(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, dict[int, set[str | None]]]:
        """Return the starts and stops of all n-gram matches, and the matched item IDs per text."""
        sequences = SequenceHashes(words.hashes(lower=True))
        matches = []
        items_by_ngram = {}
        ngrams_by_row = defaultdict(set)
        for length in self.lengths:
            hashes = sequences.sliding(length)
            starts = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            row_ids = words.owners(starts)
            low = np.searchsorted(self.hashes, hashes[starts], "left")
            high = np.searchsorted(self.hashes, hashes[starts], "right")
            is_candidate = (low < high) & (starts + length <= words.first[row_ids + 1])
            for row_id, start, *bounds in np.c_[row_ids, starts, low, high][
                is_candidate
            ].tolist():
                stop = start + length
                ngram = self._normal(
                    words.data[words.starts[start] : words.ends[stop - 1]]
                )
                if ngram not in items_by_ngram:
                    items_by_ngram[ngram] = self._items_with(ngram, slice(*bounds))
                if items_by_ngram[ngram]:
                    matches.append((start, stop))
                    ngrams_by_row[row_id].add(ngram)
        items_by_row = {
            row_id: set().union(*map(items_by_ngram.get, ngrams))
            for row_id, ngrams in ngrams_by_row.items()
        }
        return *np.array(matches, np.int64).reshape(-1, 2).T, items_by_row

    def _items_with(self, ngram: bytes, entries: slice) -> set[str | None]:
        return {
            self.item_ids[row_id]
            for row_id, start, end in self.places[entries].tolist()
            if self._normal(self.data[start:end]) == ngram
        }

    def _normal(self, passage: bytes) -> bytes:
        return b" ".join(self._WORD.findall(passage.lower()))


def _make_search_udf(index: Broadcast, cut: bool):
    """Create a UDF that searches a text and merges in hits (_HITS_TYPE) from other shards."""

    def search(texts: pa.Array, prior_hits: pa.StructArray) -> pa.StructArray:
        words = Words(texts, ALPHANUMERIC)
        starts, stops, items_by_row = index.value.find(words)
        prior_spans, prior_items = prior_hits.flatten()
        prior_starts, prior_stops = words.from_spans(prior_spans)
        starts, stops = merge_intervals(
            np.r_[starts, prior_starts], np.r_[stops, prior_stops]
        )
        item_ids = [
            sorted({*items_by_row.get(row_id, ()), *(prior_ids or ())} - {None})
            for row_id, prior_ids in enumerate(prior_items.to_pylist())
        ]
        return make_struct_array(
            n_words=words.counts,
            n_hit=words.covered(starts, stops),
            hit_spans=words.to_spans(starts, stops),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            text=(
                words.without(starts, stops)
                if cut
                else pa.nulls(len(texts), pa.string())
            ),
        )

    return text_udf(search, _FINDINGS_TYPE)


def _flag_contamination(
    findings: Column, min_percent: int, cut: bool, text_col: str
) -> Column:
    contaminated = (findings.n_hit > 0) & (
        100 * findings.n_hit >= min_percent * findings.n_words
    )
    fields = [
        findings[name].alias(name)
        for name in ("n_words", "n_hit", "hit_spans", "item_ids")
    ]
    text_fields = [findings.text.alias(text_col)] if cut else []
    return F.struct(*text_fields, *fields, contaminated.alias("contaminated"))
