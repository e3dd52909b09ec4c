"""Graph operators: connected components and rollups over ownership hierarchies.

Both algorithms shorten paths by a constant factor per iteration, so long chains converge quickly.
Each iteration is materialized to shared storage to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ledgerdock.operators.skew import join_lookup
from ledgerdock.storage import materialize


def connected_groups(
    memberships: DataFrame, node_col: str, token_col: str
) -> DataFrame:
    """Find the connected components of nodes that share a token, directly or transitively.

    Returns `node_col` and group_id, the component's minimum node, for every node except that
    minimum. Nodes sharing a token are linked only to the smallest of them, never pairwise.
    """
    node_tokens = memberships.select(F.col(node_col).alias("high"), token_col)
    shared_tokens = node_tokens.groupBy(token_col).agg(
        F.min("high").alias("low"), F.max("high").alias("top")
    )
    shared_tokens = materialize(
        shared_tokens.where("low < top").drop("top"), "shared_tokens"
    )
    edges = (
        join_lookup(node_tokens, shared_tokens, [token_col])
        .where("high > low")
        .select("high", "low")
    )
    return contract_to_stars(edges).toDF(node_col, "group_id")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges (high, low), with high > low, so each node points to its component's minimum.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which never increase the number of edges.
    """
    while True:
        edges = materialize(edges.distinct(), "links")
        degrees = _degree_stats(edges)
        if not degrees.unsettled:
            return edges.select("high", "low")
        edges = _small_star(
            _large_star(edges, degrees.most_as_low), degrees.most_as_high
        )


def roll_up_tree(
    nodes: DataFrame, node_col: str, parent_col: str, value_col: str
) -> DataFrame:
    """Roll up a hierarchy into `node_col`, root_id, depth, `value_col` and subtree_total per node.

    A node whose parent is null or unknown is a root. Nodes that never reach a root, because
    their ancestor chain contains a cycle, have null root_id, depth and subtree_total.
    """
    nodes = nodes.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("jump"),
        F.col(value_col).alias("own"),
    )
    parent_lookup = nodes.select(
        F.col("node").alias("jump"), F.lit(True).alias("has_parent")
    )
    state = join_lookup(nodes, parent_lookup, ["jump"], "left").selectExpr(
        "node",
        "own",
        "own AS total",
        "if(has_parent, jump, NULL) AS jump",
        "if(has_parent, NULL, node) AS root_id",
        "if(has_parent, NULL, 0L) AS depth",
    )
    jump_distance = 1
    while True:
        state = materialize(state, "tree")
        unresolved_count, max_depth = state.selectExpr(
            "count(jump)", "max(depth)"
        ).first()
        # Depths are contiguous: if no tree reaches the maximum depth resolvable so far,
        # every unresolved node must lead to a cycle.
        if not unresolved_count or max_depth != jump_distance - 1:
            break
        state = _pointer_jump(state, jump_distance)
        jump_distance *= 2
    return state.select(
        F.col("node").alias(node_col),
        "root_id",
        "depth",
        F.col("own").alias(value_col),
        F.expr("if(root_id IS NULL, NULL, total) AS subtree_total"),
    )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour."""
    min_neighbours = _lowest_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left", at_most=max_degree)
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        join_lookup(edges, _lowest_neighbours(edges), ["high"], at_most=max_degree)
        .selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _degree_stats(edges: DataFrame) -> Row:
    """Return the maximum degree at each endpoint and the number of nodes not yet in a star."""
    endpoints = edges.selectExpr(
        "stack(2, high, 1, 0, low, 0, 1) AS (node, as_high, as_low)"
    )
    degrees = (
        endpoints.groupBy("node").sum("as_high", "as_low").toDF(*endpoints.columns)
    )
    return degrees.selectExpr(
        "max(as_high) AS most_as_high",
        "max(as_low) AS most_as_low",
        "count_if(as_high > 0 AND as_high + as_low > 1) AS unsettled",
    ).first()


def _pointer_jump(state: DataFrame, jump_distance: int) -> DataFrame:
    """Run one pointer-jumping step, doubling the number of levels the state covers.

    `jump` is the ancestor exactly `jump_distance` levels up, or null if the root is closer and
    thus already resolved. `total` covers descendants fewer than `jump_distance` levels down, so
    adding the totals of the nodes that point to a node counts each descendant exactly once.
    """
    ancestors = state.selectExpr(
        "node AS jump",
        "jump AS next_jump",
        "root_id AS next_root",
        "depth AS next_depth",
    )
    unresolved = state.where("jump IS NOT NULL")
    advanced = join_lookup(unresolved, ancestors, ["jump"]).selectExpr(
        "node",
        "own",
        "total",
        "next_jump AS jump",
        "next_root AS root_id",
        f"next_depth + {jump_distance} AS depth",
    )
    descendant_totals = unresolved.groupBy(F.col("jump").alias("node")).agg(
        F.sum("total").alias("deeper")
    )
    return (
        advanced.unionByName(state.where("jump IS NULL"))
        .join(descendant_totals, "node", "left")
        .withColumn("total", F.col("total") + F.zeroifnull("deeper"))
        .drop("deeper")
    )
