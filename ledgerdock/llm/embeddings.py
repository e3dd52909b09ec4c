"""Near-duplicate embedding detection using sorted random projections.

Each pass builds a sort key for every vector by concatenating 63 random-hyperplane hashes
(Charikar, 2002). Similar vectors tend to share a long key prefix, so vectors are sorted by key and
compared within a sliding window. The verified pairs from all passes are unioned.

A window cannot cover every pair in a large group, so links are then counted exactly within each
connected component. Core vectors, those within half the threshold angle of the component's
centroid, are all linked to each other and need no comparison. Pairs that involve a non-core vector
are compared in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.llm.batches import list_lengths, run_starts
from ledgerdock.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
    with_component_root,
)
from ledgerdock.llm.rows import store
from ledgerdock.operators.skew import join_lookup

_KEY_BITS = 63

# Windows do not cross partition boundaries. This many per partition keeps the recall loss small.
_WINDOWS_PER_PARTITION = 128

# Prevents rounding error from counting two vectors on the core boundary as linked.
_CORE_MARGIN = 1e-9


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.999,
    count_links: bool = True,
    passes_at_once: int = 4,
    tile_rows: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors, returning the id, n_links, component_id and kept for each row.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`.
    n_links is the number of other rows linked to a row, component_id is the minimum id in its
    connected component, and kept is true if that is the row's own id.

    The number of passes grows with the number of vectors, so that an isolated pair exactly at the
    threshold is found with probability `recall`, assuming the other vectors are isotropic.
    `passes_at_once` copies of the vectors are on disk at a time. That setting and `tile_rows` only
    affect resource usage. Link counting compares every pair in a component unless both vectors are
    in its core. If `count_links` is false, n_links is omitted and no step scales worse than the
    passes.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked; nor
    are vectors of different dimensions. Identical vectors are always linked, including duplicate
    rows. Null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    rows = vectors.select(
        F.col(id_col).alias("id"),
        _valid_vector_or_null(F.col(vector_col)).alias("vector"),
    )
    nodes = rows.where("vector IS NOT NULL").groupBy("vector")
    nodes = nodes.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = store(nodes.withColumn("node", F.monotonically_increasing_id()), "vectors")

    num_nodes = nodes.count()
    edge_dfs = [
        store(
            _find_sorted_neighbour_edges(nodes, num_nodes, passes, threshold, window),
            "neighbours",
        )
        for passes in batched(
            range(estimate_required_passes(num_nodes, threshold, window, recall)),
            passes_at_once,
        )
    ]
    roots = connected_components(reduce(DataFrame.union, edge_dfs))

    members = store(_component_members(nodes, roots), "linked_vectors")
    if count_links:
        members = store(_count_links(members, threshold, tile_rows), "link_counts")
    component_id = F.coalesce("component_id", "id")
    return join_lookup(rows, members.drop("id"), ["vector"], "left").select(
        F.col("id").alias(id_col),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def estimate_required_passes(
    num_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find a pair at the threshold with probability `recall`.

    A pass finds the pair if its common key prefix is long enough that only `window` of the
    `num_vectors` vectors share it.
    """
    bit_match_prob = 1 - math.acos(threshold) / math.pi
    pass_miss_prob = 1 - bit_match_prob ** math.log2(max(num_vectors / window, 1))
    return math.ceil(math.log(1 - recall, pass_miss_prob)) if pass_miss_prob else 1


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _find_sorted_neighbour_edges(
    nodes: DataFrame,
    num_nodes: int,
    passes: tuple[int, ...],
    threshold: float,
    window: int,
) -> DataFrame:
    """Return edges (EDGE_SCHEMA) connecting the similar neighbours found in the given passes."""

    def compute_sort_keys(vectors: pa.Array) -> pa.Array:
        keys = np.zeros((len(vectors), len(passes)), np.int64)
        for rows, unit_vectors in _group_by_dimension(vectors):
            for pass_index, seed in enumerate(passes):
                planes = np.random.default_rng(seed).standard_normal(
                    (unit_vectors.shape[1], _KEY_BITS)
                )
                keys[rows, pass_index] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), len(passes)).cast(
            pa.list_(pa.int64())
        )

    keys = F.arrow_udf(compute_sort_keys, "array<bigint>")("vector")
    keyed_nodes = nodes.select(
        "node", "vector", F.posexplode(keys).alias("turn", "key")
    )
    # The trailing hash acts as a salt, so vectors with the same key can span partitions.
    sort_cols = ["turn", F.size("vector"), "key", F.xxhash64("vector", "turn")]
    num_partitions = max(
        len(passes) * (num_nodes // (window * _WINDOWS_PER_PARTITION)), 1
    )
    return (
        keyed_nodes.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_scan_windows, threshold=threshold, window=window), EDGE_SCHEMA
        )
    )


def _scan_windows(
    batches: Iterator[pa.RecordBatch], threshold: float, window: int
) -> Iterator[pa.RecordBatch]:
    """Compare each block of `window` sorted vectors with itself and the previous `window` rows."""
    group_key = None
    for batch in batches:
        pass_ids = batch["turn"].to_numpy()
        dims = list_lengths(batch["vector"])
        block_starts = run_starts(pass_ids, dims, np.arange(len(batch)) // window)
        pairs = []
        for start, stop in pairwise([*block_starts.tolist(), len(batch)]):
            block = batch.slice(start, stop - start)
            nodes = block["node"].to_numpy()
            vectors = _normalize_vectors(block["vector"])
            if group_key != (pass_ids[start], dims[start]):
                group_key = (pass_ids[start], dims[start])
                window_nodes = nodes
                window_vectors = vectors
            else:
                window_nodes = np.concatenate([window_nodes[-window:], nodes])
                window_vectors = np.concatenate([window_vectors[-window:], vectors])
            pairs.append(
                _spanning_pairs(
                    vectors @ window_vectors.T >= threshold, nodes, window_nodes
                )
            )
        if pairs:
            yield build_star_edges(*np.hstack(pairs))


def _spanning_pairs(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Return node pairs with the same connectivity as `adjacency`.

    Consecutive duplicate rows are expanded only once.
    """
    packed = np.packbits(adjacency, axis=1)
    is_duplicate = np.r_[False, (packed[1:] == packed[:-1]).all(axis=1)] & packed.any(
        axis=1
    )
    row, col = np.nonzero(adjacency[~is_duplicate])
    first_match = adjacency[is_duplicate].argmax(axis=1)
    return np.c_[
        [row_ids[~is_duplicate][row], col_ids[col]],
        [row_ids[is_duplicate], col_ids[first_match]],
    ]


def _component_members(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the nodes that have duplicates or links, with their root and component_id."""
    nodes = with_component_root(nodes, roots)
    components = nodes.groupBy("root").agg(F.min("id"), F.sum("copies"))
    components = (
        components.toDF("root", "component_id", "size").where("size > 1").drop("size")
    )
    return join_lookup(nodes, store(components, "components"), ["root"])


def _component_centroids(members: DataFrame) -> DataFrame:
    """Return each component's root and mean, its approximate centroid direction.

    Link counts are exact regardless of the direction chosen.
    """
    scale = F.greatest(F.array_max("vector"), -F.array_min("vector")).alias("scale")
    elements = members.select(
        "root", scale, F.posexplode("vector").alias("axis", "value")
    )
    sums = elements.groupBy("root", "axis").agg(F.expr("sum(value / scale) AS total"))
    sorted_sums = F.sort_array(F.collect_list(F.struct("axis", "total")))
    return sums.groupBy("root").agg(sorted_sums.total.alias("mean"))


def _count_links(members: DataFrame, threshold: float, tile_rows: int) -> DataFrame:
    """Return vector, n_links and component_id for each component member."""
    is_core = (
        _cosine_similarity("vector", "mean")
        >= math.sqrt((1 + threshold) / 2) + _CORE_MARGIN
    )
    members = join_lookup(
        members, store(_component_centroids(members), "means"), ["root"]
    )
    members = store(members.withColumn("is_core", is_core).drop("mean"), "cores")

    component_stats = members.groupBy("root").agg(
        F.sum(F.when(F.col("is_core"), F.col("copies"))).alias("core_copies"),
        F.ceil(F.count_if("is_core") / tile_rows).alias("core_blocks"),
        F.ceil(F.count_if(~F.col("is_core")) / tile_rows).alias("rim_blocks"),
    )
    members = join_lookup(members, store(component_stats, "vector_groups"), ["root"])
    implied_links = F.expr("if(is_core, core_copies, copies) - 1")
    return members.join(_count_in_tiles(members, threshold), "node", "left").select(
        "vector",
        (implied_links + F.zeroifnull("partners")).alias("n_links"),
        "component_id",
    )


def _count_in_tiles(members: DataFrame, threshold: float) -> DataFrame:
    """Count each node's linked rows as partners, over pairs with at least one non-core vector.

    Non-core (rim) blocks are numbered first. Each is compared with itself and all later blocks.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        vectors = _normalize_vectors(tile["vector"].combine_chunks())
        copies = tile["copies"].to_numpy()
        blocks = tile["block"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        left, right = (
            np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        adjacency = (vectors[left] @ vectors[right].T >= threshold) & (
            left[:, None] != right
        )
        link_counts[left], link_counts[right] = (
            adjacency @ copies[right],
            copies[left] @ adjacency,
        )
        return pa.table({"node": tile["node"], "partners": link_counts}).filter(
            link_counts > 0
        )

    blocks = members.where("rim_blocks > 0").selectExpr(
        "root",
        "node",
        "copies",
        "vector",
        "if(is_core, rim_blocks, 0) + pmod(xxhash64(node), if(is_core, core_blocks, rim_blocks)) "
        "AS block",
        "explode(sequence(0, rim_blocks + if(is_core, 0, core_blocks) - 1)) AS met",
    )
    return (
        blocks.withColumns(
            {"low": F.least("block", "met"), "high": F.greatest("block", "met")}
        )
        .groupBy("root", "low", "high")
        .applyInArrow(count_tile_links, "node bigint, partners bigint")
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        result = np.zeros(len(left))
        for rows, unit_vectors in _group_by_dimension(left):
            result[rows] = np.einsum(
                "ij,ij->i", unit_vectors, _normalize_vectors(right.take(rows))
            )
        return pa.array(np.nan_to_num(result))

    return F.arrow_udf(compute_similarities, "double")(left_col, right_col)


def _group_by_dimension(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct vector dimension."""
    dims = list_lengths(vectors)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, _normalize_vectors(vectors.take(rows))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize valid vectors of the same dimension, avoiding overflow."""
    matrix = vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
