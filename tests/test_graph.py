"""Tests comparing connected components and tree rollups with naive reference implementations."""

from __future__ import annotations

from random import Random

from ledgerdock.operators.graph import connected_groups, roll_up_tree
from tests.support import as_multiset, create_df


def test_connected_components_span_long_chains(spark):
    rng = Random(3)
    chain = rng.sample(range(1000), 300)
    memberships = [
        (node, index + offset) for index, node in enumerate(chain) for offset in (0, 1)
    ]
    memberships += [tuple(rng.choices(range(1000, 1300), k=2)) for _ in range(300)]

    groups: list[set[int]] = []
    for token in {token for _, token in memberships}:
        members = {node for node, node_token in memberships if node_token == token}
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]

    result_df = connected_groups(
        create_df(spark, "id bigint, token int", memberships), "id", "token"
    )
    assert as_multiset(result_df) == as_multiset(expected)


def test_tree_rollup_handles_deep_trees_and_skips_cycles(spark):
    rng = Random(4)
    parents = {node: node - 1 for node in range(65)}
    parents |= {node: rng.choice([None, *range(100, 160)]) for node in range(100, 160)}
    parents |= {200: 200, 201: 202, 202: 201, 203: 201}

    def get_path_to_root(node: int) -> list[int] | None:
        path = [node]
        while parents[path[-1]] in parents:
            path.append(parents[path[-1]])
            if len(path) > len(parents):
                return None
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    totals = {
        node: sum(
            descendant for descendant in paths if node in (paths[descendant] or [])
        )
        for node in paths
    }
    expected = [
        (
            (node, path[-1], len(path) - 1, node, totals[node])
            if path
            else (node, None, None, node, None)
        )
        for node, path in paths.items()
    ]

    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes_df = create_df(spark, "id bigint, parent bigint, value bigint", rows)
    assert as_multiset(roll_up_tree(nodes_df, "id", "parent", "value")) == as_multiset(
        expected
    )
