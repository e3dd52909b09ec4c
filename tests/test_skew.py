"""Tests for the skew-handling operators against their unoptimized equivalents."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerdock.operators.key_filter import split_by_keys, anti_join_by_keys
from ledgerdock.operators.ordered import OrderedGroups
from ledgerdock.operators.quantiles import quantile_boundaries, exact_percentiles
from ledgerdock.operators.skew import find_hot_keys, salted_join, join_lookup
from tests.support import as_multiset, create_df, work_of


@pytest.fixture(scope="module")
def skewed(large):
    """Return a DataFrame where key 0 and the null key each account for a third of the rows."""
    return large.range(0, 3000, numPartitions=6).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 200 + 1 END AS key",
        "id * 7919 % 3001 AS place",
        "if(id % 700 < 2, id, NULL) AS rare",
    )


def test_find_hot_keys_detects_only_skewed_keys(spark, large, skewed):
    assert as_multiset(
        skewed.where(find_hot_keys(skewed, ["key"])).select("key").distinct()
    ) == as_multiset([(0,), (None,)])
    assert find_hot_keys(large.range(3000), ["id"]) is None
    assert find_hot_keys(large.range(0), ["id"]) is None
    assert find_hot_keys(spark.range(3000).selectExpr("0 AS id"), ["id"]) is None


def test_key_filter_keeps_all_matches_and_avoids_shuffling_unmatched_rows(
    large, skewed
):
    keys_df = create_df(large, "key int", [(5,), (8,), (None,)])
    candidates_df, unmatched_df = split_by_keys(skewed, keys_df, ["key"])
    assert as_multiset(candidates_df) == as_multiset(
        skewed.where("key IN (5, 8) OR key IS NULL")
    )
    assert as_multiset(candidates_df) + as_multiset(unmatched_df) == as_multiset(skewed)
    with work_of(large) as metrics:
        actual = as_multiset(anti_join_by_keys(skewed, keys_df.dropna(), ["key"]))
    assert actual == as_multiset(skewed.join(keys_df, "key", "left_anti"))
    assert metrics.shuffled_rows < 100


def test_salted_join_distributes_hot_key_across_tasks(large, skewed):
    left_df = skewed.select("key", "place")
    right_df = skewed.where("place < 30").select("key", "rare")
    joined_df = salted_join(left_df, right_df, ["key"], find_hot_keys(left_df, ["key"]))
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert as_multiset(row[:-1] for row in rows) == as_multiset(
        left_df.join(right_df, "key")
    )
    assert len({row.task for row in rows if row.key == 0}) > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(large, skewed, how):
    lookup_df = large.range(150).selectExpr("int(id) AS key", "-id AS label")
    assert as_multiset(join_lookup(skewed, lookup_df, ["key"], how)) == as_multiset(
        skewed.join(lookup_df, "key", how)
    )


def test_no_task_receives_all_rows_of_a_hot_key(large, skewed):
    joined_df = join_lookup(skewed, large.range(150).toDF("key"), ["key"], "left")
    numbered_df = (
        OrderedGroups.of(skewed, ["key"], ["place"])
        .with_running_sums(n=F.lit(1))
        .rows()
    )
    for result_df in (joined_df, numbered_df.where("n > 0")):
        task_counts_df = (
            result_df.withColumn("task", F.spark_partition_id())
            .groupBy("key", "task")
            .count()
        )
        assert task_counts_df.agg(F.max("count")).first()[0] < 500


@pytest.mark.parametrize("by", [["key"], []])
def test_ordered_groups_match_window_functions(skewed, by):
    sparse_col = F.col("rare")
    position_col = F.col("place")
    order_by = ["place"]
    groups = (
        OrderedGroups.of(skewed, by, order_by)
        if by
        else OrderedGroups.single(skewed, order_by)
    )
    actual = (
        groups.with_running_sums(running=position_col)
        .with_totals(total=sparse_col)
        .with_preceding("before", sparse_col)
        .with_following("after", sparse_col)
    )
    window = Window.partitionBy(by).orderBy("place")
    expected_df = skewed.select(
        "*",
        F.sum(position_col).over(window),
        F.sum(sparse_col).over(Window.partitionBy(by)),
        F.last(sparse_col, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.first(sparse_col, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert as_multiset(actual.rows()) == as_multiset(expected_df)


def test_duplicate_rows_are_numbered_consecutively_across_slices(large):
    duplicates_df = large.range(0, 800, numPartitions=8).selectExpr(
        "1 AS key", "1 AS place"
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["place"]).with_running_sums(
        n=F.lit(1)
    )
    assert groups.sliced.select("_slice").distinct().count() > 3
    assert sorted(row.n for row in groups.rows().collect()) == list(range(1, 801))


@pytest.fixture(scope="module")
def amounts() -> dict[str | None, list[Decimal]]:
    rng = Random(5)
    cents_by_group = {
        "one": [5],
        "two": [-1, 0],
        None: [rng.randrange(-(10**7), 10**9) for _ in range(1001)],
        "ties": [rng.choice([0, 100, 100, 101]) for _ in range(400)],
        "one bucket": [10**18 - 1 - rng.randrange(5000) for _ in range(2000)],
    }
    return {
        group: sorted(Decimal(n).scaleb(-2) for n in values)
        for group, values in cents_by_group.items()
    }


def test_percentiles_and_quantile_boundaries_match_full_sort(large, amounts):
    rows = [(group, value) for group, values in amounts.items() for value in values]
    df = create_df(large, "kind string, amount decimal(18,2)", rows)

    def compute_percentile(values: list[Decimal], percent: int) -> Fraction:
        lower_index, remainder = divmod((len(values) - 1) * percent, 100)
        lower = Fraction(values[lower_index])
        upper = Fraction(values[lower_index + bool(remainder)])
        return lower + (upper - lower) * remainder / 100

    assert as_multiset(
        exact_percentiles(df, ["kind"], "amount", [1, 50, 99])
    ) == as_multiset(
        (
            group,
            len(values),
            *[compute_percentile(values, percent) for percent in (0, 1, 50, 99, 100)],
        )
        for group, values in amounts.items()
    )
    assert dict(quantile_boundaries(df, ["kind"], "amount", 3).collect()) == {
        group: [values[(quantile * len(values) - 1) // 3] for quantile in (1, 2, 3)]
        for group, values in amounts.items()
    }
