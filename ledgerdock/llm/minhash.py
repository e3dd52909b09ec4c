"""Near-duplicate document clustering with one-permutation MinHash and LSH.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). Each empty bin copies the first non-empty bin in its own random probe order
(Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017). Documents whose
signatures match across a whole band of bins share an LSH bucket.

Bucket members are compared with a centre (a star graph) rather than pairwise. Members left outside
the bucket's largest component become centres in later iterations, so a poor choice of centre loses
no connectivity, and members of the same component are never compared. Every edge is verified
against the full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import (
    lengths_to_offsets,
    run_starts,
    make_struct_array,
    text_udf,
)
from ledgerdock.llm.components import connected_components, with_component_root
from ledgerdock.llm.rows import (
    shuffle_hash_join,
    deterministic_random,
    evaluate_once,
    row_key,
    store,
)
from ledgerdock.llm.words import SequenceHashes, Words, mix64
from ledgerdock.operators.key_filter import split_by_keys
from ledgerdock.operators.skew import join_lookup

# The number of centres per bucket grows by this factor in each iteration.
_CENTRE_GROWTH_FACTOR = 64

# Larger buckets are salted across several tasks, with the centres replicated to each slice.
_MEMBERS_PER_SLICE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if the Jaccard similarity of their shingle sets is at least `threshold`.
    A shingle is `shingle_words` consecutive words; a shorter text is a single shingle. Words are
    split on ASCII whitespace, with A to Z lowercased. The number of bands, each of `band_rows`
    bins, is chosen so that a pair exactly at the threshold shares no bucket with probability at
    most `miss_rate`.

    Buckets with more than `crowd` members outside their largest component are first pruned using
    shared shingle counts. This affects only the runtime, not the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 5
    miss_rate: float = 1e-6
    crowd: int = 512

    def __post_init__(self):
        if not 0.5 <= self.threshold <= 1:
            raise ValueError("threshold must lie between 0.5 and 1")

    @cached_property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def reaches_threshold(self, intersection: Column, union: Column) -> Column:
        """Check the Jaccard threshold in integer arithmetic to avoid rounding errors on ties."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return intersection * denominator >= union * numerator

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words(texts)
        doc_indices, starts, stops = words.windows(self.shingle_words, or_whole=True)
        hashes = SequenceHashes(words.hashes(lower=True)).of(starts, stops)
        for start, stop in pairwise(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)).tolist()
        ):
            shingles = np.sort(hashes[start:stop])
            yield shingles[run_starts(shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified MinHash signature of a sorted, non-empty set, one value per bin."""
        probes, probe_ranks = self._probing
        bins = ((shingles >> 32) * np.uint64(len(probes)) >> 32).view(np.int64)
        min_indices = run_starts(bins)
        minima = np.zeros(len(probes), np.uint64)
        minima[bins[min_indices]] = shingles[min_indices]
        return minima[
            probes[np.arange(len(probes)), probe_ranks[bins[min_indices]].min(axis=0)]
        ]

    @cached_property
    def _probing(self) -> tuple[np.ndarray, np.ndarray]:
        """The densification lookup tables `(probes, probe_ranks)`.

        Bin i probes `probes[i]` in order, itself first, reaching bin j at step `probe_ranks[j, i]`.
        """
        num_bins = self.bands * self.band_rows
        sort_keys = mix64(
            np.arange(1, num_bins * num_bins + 1, dtype=np.uint64)
        ).reshape(num_bins, num_bins)
        np.fill_diagonal(sort_keys, 0)
        probes = sort_keys.argsort(axis=1)
        return probes, np.ascontiguousarray(probes.argsort(axis=1).T, np.int16)

    def summaries(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        shingle_sets = list(self.shingle_sets(texts))
        bin_indices = np.arange(self.bands * self.band_rows, dtype=np.uint64)
        signatures = np.zeros((len(shingle_sets), len(bin_indices)), np.uint64)
        for row, shingles in enumerate(shingle_sets):
            if shingles.size:
                signatures[row] = self.signature(shingles)
        buckets = (
            mix64(signatures + bin_indices)
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        return make_struct_array(
            n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
            digest=pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
                pa.binary(),
            ),
            buckets=_to_list_array(
                list(buckets.reshape(len(shingle_sets), self.bands))
            ),
        )

    def full_sets(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set and a parity bitmap of two to four bits per shingle."""
        shingle_sets = list(self.shingle_sets(texts))
        return make_struct_array(
            shingles=_to_list_array(shingle_sets),
            parities=_to_list_array(
                [_parity_bitmap(shingles) for shingles in shingle_sets]
            ),
        )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates and return each document's id, n_shingles, component_id and kept.

    `component_id` is the lowest id in the document's connected component, and `kept` is true if
    that is the document's own id. Null texts and texts without words match nothing. Null ids sort
    last. Duplicate rows with the same id all get the same result. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(docs, minhash, id_col, text_col).select(
        F.col("key.id").alias(id_col),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        F.expr("key.id <=> leader.id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the row with the lowest id in each group of `near_duplicate_groups`, unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    leaders = _assign_components(docs, minhash, id_col, text_col).where("key = leader")
    leaders = store(leaders.groupBy("key").agg(F.count("*").alias("copies")), "leaders")
    keyed_docs = docs.select(
        row_key(id_col, text_col).alias("key"), F.struct("*").alias("row")
    )
    deduplicated = shuffle_hash_join(keyed_docs, leaders)
    if not leaders.where("copies > 1").isEmpty():
        deduplicated = deduplicated.dropDuplicates(["key"])
    return deduplicated.select("row.*")


def _assign_components(
    docs: DataFrame, minhash: MinHashConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's key, n_shingles and leader (the key of its component's first row)."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    summary_udf = text_udf(
        minhash.summaries,
        "struct<n_shingles: bigint, digest: binary, buckets: array<bigint>>",
    )
    summaries = texts.select("key", summary_udf("text").alias("summary")).select(
        "key", "summary.*"
    )
    summaries = store(summaries, "signatures")

    # Collapse all documents with identical shingle sets into a single node.
    first_key = F.min(F.struct(F.isnull("key.id").alias("is_last"), "key")).alias(
        "first"
    )
    nodes = (
        summaries.where("n_shingles > 0").groupBy("digest", "buckets").agg(first_key)
    )
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()), "sets")

    nodes = with_component_root(
        nodes, _cluster_candidates(_find_lsh_candidates(nodes, texts, minhash), minhash)
    )
    leaders = store(
        nodes.groupBy("root").agg(F.min("first").key.alias("leader")), "roots"
    )
    labels = store(
        join_lookup(nodes, leaders, ["root"]).select("digest", "leader"), "labels"
    )
    labelled = join_lookup(summaries.drop("buckets"), labels, ["digest"], "left")
    return labelled.select(
        "key", "n_shingles", F.coalesce("leader", "key").alias("leader")
    )


def _find_lsh_candidates(
    nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return node, buckets, company, n, parities and shingles for nodes that share a bucket.

    `company` is the total size of a node's shared buckets. It is highest for the most
    representative node of a group.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store(
        members.groupBy("bucket").count().where("count > 1"), "shared_buckets"
    )
    max_bucket_size = _max_or_zero(shared_buckets, "count")
    candidate_keys = (
        join_lookup(
            _prefilter_by_key(members, shared_buckets, "bucket"),
            shared_buckets,
            ["bucket"],
            at_most=max_bucket_size,
        )
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
        .join(nodes.select("node", "first.key"), "node")
    )
    shingle_set_udf = text_udf(
        minhash.full_sets, "struct<shingles: array<bigint>, parities: array<bigint>>"
    )
    candidate_keys = store(candidate_keys, "wanted_sets")
    candidates = shuffle_hash_join(
        _prefilter_by_key(texts, candidate_keys, "key"), candidate_keys
    ).dropDuplicates(["key"])
    candidates = candidates.withColumn("set", shingle_set_udf("text"))
    num_shingles = F.size("set.shingles").cast("bigint").alias("n")
    return store(
        candidates.select("node", "buckets", "company", num_shingles, "set.*"),
        "candidates",
    )


def _cluster_candidates(candidates: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Find connected components by iteratively comparing bucket members with centres."""
    roots = candidates.selectExpr("node", "node AS root").limit(0)
    members = candidates.selectExpr(
        "explode(buckets) AS bucket", "node", "node AS root", "company", "n", "parities"
    )
    for iteration in count():
        members, max_unresolved = _find_unresolved_members(members)
        if iteration == 1 and max_unresolved > minhash.crowd:
            members, max_unresolved = _find_unresolved_members(
                _prune_large_buckets(members, candidates, minhash)
            )
        if not max_unresolved:
            return roots
        num_centres = _CENTRE_GROWTH_FACTOR**iteration
        is_sampled = (
            deterministic_random("node", F.lit(iteration)) * F.col("outsiders")
            < num_centres
        )
        is_centre = (
            F.expr("root != main_root") & is_sampled
            if iteration
            else F.expr("root = main_root")
        )
        members = store(members.withColumn("is_centre", is_centre), "members")
        edges = _verify_pairs(_stars(members, minhash), candidates, minhash)
        roots = connected_components(edges.union(roots))
        if max_unresolved <= num_centres:
            return roots
        members = with_component_root(members.where("NOT is_centre"), roots)


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and the maximum `outsiders`.

    Each member gets its bucket's `size`, `main_root` (the root of the largest component) and
    `outsiders` (the number of members in other components).
    """
    members = members.select("bucket", "node", "root", "company", "n", "parities")
    component_stats = members.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.max("company").alias("company")
    )
    buckets = (
        component_stats.groupBy("bucket")
        .agg(
            F.sum("size").alias("size"),
            F.max(F.struct("size", "company", "root")).alias("main"),
        )
        .selectExpr(
            "bucket", "size", "main.root AS main_root", "size - main.size AS outsiders"
        )
    )
    buckets = store(buckets.where("outsiders > 0"), "undecided_buckets")
    max_size, max_unresolved = (
        value or 0 for value in buckets.agg(F.max("size"), F.max("outsiders")).first()
    )
    return join_lookup(members, buckets, ["bucket"], at_most=max_size), max_unresolved


def _prune_large_buckets(
    members: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Drop members of large buckets that cannot match any other component in the bucket.

    Pages built from one template share buckets but have too much unique text to match. A shingle
    found in only one component cannot be in a cross-component intersection, which gives an upper
    bound on a member's similarity to other components.
    """
    members = store(members, "members")
    is_large_bucket = F.col("outsiders") > minhash.crowd
    large_bucket_rows = members.where(is_large_bucket)
    shingles = candidates.join(
        large_bucket_rows.select("node", "root").distinct(), "node"
    ).select("node", "root", F.explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        F.expr("min(root) < max(root) AS is_common")
    )
    common_shingles = store(
        shingle_flags.where("is_common").select("shingle"), "common_shingles"
    )
    common_counts = (
        join_lookup(shingles, common_shingles, ["shingle"], "left_semi")
        .groupBy("node")
        .count()
    )
    large_bucket_rows = large_bucket_rows.join(
        store(common_counts.toDF("node", "common"), "common_counts"), "node"
    )

    bounds = large_bucket_rows.groupBy("bucket").agg(
        F.min("n"), F.min(F.col("n") - F.col("common"))
    )
    bounds = store(bounds.toDF("bucket", "least_n", "least_own"), "crowd_bounds")
    min_union_size = F.expr("n + greatest(least_own, least_n - common)")
    viable_members = join_lookup(large_bucket_rows, bounds, ["bucket"]).where(
        minhash.reaches_threshold(F.col("common"), min_union_size)
    )
    return members.where(~is_large_bucket).unionByName(
        viable_members.select(members.columns)
    )


def _stars(members: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return candidate (node, centre) pairs that share a bucket but are in different components."""
    num_slices = F.ceil(F.col("size") / _MEMBERS_PER_SLICE)
    salted_members = members.withColumn(
        "slice", F.pmod(F.xxhash64("node"), num_slices)
    ).alias("spoke")
    all_slices = F.explode(F.sequence(F.lit(0), num_slices - 1))
    centres = members.where("is_centre").withColumn("slice", all_slices).alias("centre")
    join_condition = F.expr(
        "spoke.bucket = centre.bucket AND spoke.slice = centre.slice AND spoke.root != centre.root "
        "AND (NOT spoke.is_centre OR spoke.node < centre.node)"
    )
    # Each differing parity bit implies a shingle in only one set, so no true match is dropped.
    total_size = F.col("spoke.n") + F.col("centre.n")
    size_diff = F.abs(F.col("spoke.n") - F.col("centre.n"))
    parity_diff = _hamming_distance(F.col("spoke.parities"), F.col("centre.parities"))
    for min_diff in (size_diff, parity_diff):
        join_condition &= minhash.reaches_threshold(
            total_size - min_diff, total_size + min_diff
        )
    return (
        salted_members.join(centres, join_condition)
        .selectExpr("spoke.node", "centre.node AS centre")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the pairs whose Jaccard similarity on the full shingle sets meets the threshold."""
    pairs = store(pairs, "pairs")
    shingle_sets = candidates.select("node", "n", "shingles")
    node_sets = _prefilter_by_key(shingle_sets, pairs, "node")
    centre_sets = _prefilter_by_key(
        shingle_sets.toDF("centre", "centre_n", "centre_shingles"), pairs, "centre"
    )
    max_pairs_per_centre = _max_or_zero(pairs.groupBy("centre").count(), "count")
    pairs = join_lookup(
        pairs.join(node_sets, "node"),
        centre_sets,
        ["centre"],
        at_most=max_pairs_per_centre,
    )
    intersection_size = F.size(F.array_intersect("shingles", "centre_shingles")).cast(
        "bigint"
    )
    total_size = F.col("n") + F.col("centre_n")
    is_similar = evaluate_once(
        intersection_size,
        lambda overlap: minhash.reaches_threshold(overlap, total_size - overlap),
    )
    return pairs.where(is_similar).select("node", "centre")


def _hamming_distance(one: Column, other: Column) -> Column:
    """Return the Hamming distance of two bitmaps, XOR-folding one if it is twice as long."""
    width = F.least(F.size(one), F.size(other))

    def xor_fold(bits: Column, index: Column) -> Column:
        return bits[index].bitwiseXOR(F.coalesce(F.get(bits, index + width), F.lit(0)))

    def add_distance(acc: Column, index: Column) -> Column:
        return acc + F.bit_count(
            xor_fold(one, index).bitwiseXOR(xor_fold(other, index))
        )

    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_distance)


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_bits = max(2 << len(shingles).bit_length(), 64)
    counts = np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits)
    return np.packbits(counts & 1).view(np.int64)


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = lengths_to_offsets([len(array) for array in arrays]).astype(np.int32)
    values = np.concatenate(
        [np.empty(0, np.int64), *(array.view(np.int64) for array in arrays)]
    )
    return pa.ListArray.from_arrays(offsets, values)


def _prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop nearly all rows of `df` with no match in `keys_df`, so a join does not shuffle them."""
    return split_by_keys(df, keys_df, [key])[0]


def _max_or_zero(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).first()[0] or 0
