"""Exact order statistics without sorting an entire group or collecting it into one partition.

A group's `n` values are ranked from 0 in sorted order, and a run of consecutive values spans
`first_rank` to `last_rank`. The SQL expressions in this module reference those three columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerdock.operators.ordered import OrderedGroups
from ledgerdock.operators.skew import join_lookup
from ledgerdock.storage import materialize

# Order-preserving logarithmic buckets, each 0.1% wide. Any DECIMAL column uses fewer than 180,000.
_BUCKET = "floor(sign(value) * log1p(abs(value)) * 1000)"


def values_at_ranks(
    df: DataFrame, by: Sequence[str], value_col: str, rank_predicate: str
) -> DataFrame:
    """Return each group's values at the target ranks: `by`, value, first_rank, last_rank, n.

    `rank_predicate` must be true for every rank range that contains a target rank. The first scan
    counts values per bucket to locate the few buckets containing those ranks. The second scan
    filters to those buckets, so only their values are sorted.
    """
    keys = ["group", "bucket"]
    values = (
        df.select(F.struct(*by).alias("group"), F.col(value_col).alias("value"))
        .where("value IS NOT NULL")
        .selectExpr("*", f"{_BUCKET} AS bucket")
    )
    group_window = Window.partitionBy("group")
    buckets = (
        values.groupBy(keys)
        .agg(F.count("*").alias("size"))
        .withColumn("n", F.sum("size").over(group_window))
        .withColumn("last_rank", F.sum("size").over(group_window.orderBy("bucket")) - 1)
        .selectExpr("*", "last_rank - size + 1 AS first_rank")
        .where(rank_predicate)
    )
    buckets = materialize(buckets, "buckets")
    (max_bucket_size,) = buckets.agg(F.max("size")).first()

    bucket_offsets = buckets.selectExpr(*keys, "n", "first_rank AS start")
    histogram = (
        join_lookup(values, bucket_offsets, keys)
        .groupBy(*bucket_offsets.columns, "value")
        .count()
    )
    return (
        OrderedGroups.of(histogram, keys, ["value"], at_most=max_bucket_size or 0)
        .with_running_sums(so_far=F.col("count"))
        .rows()
        .selectExpr(
            "group.*",
            "value",
            "start + so_far - count AS first_rank",
            "start + so_far - 1 AS last_rank",
            "n",
        )
        .where(rank_predicate)
    )


def percentile_contribution(
    value_sql: str,
    percentile: int,
    first_rank: str = "first_rank",
    last_rank: str = "last_rank",
) -> str:
    """Return SQL for the contribution of a run of equal values to a percentile (null if none).

    The percentile is linearly interpolated between the two values around rank
    percentile/100 * (n-1), so it is the sum of the group's contributions. Exact for DECIMAL values.
    """
    distance = _hundredths_from_percentile(percentile, first_rank, last_rank)
    weight = f"CAST((100 - {distance}) * 0.01 AS DECIMAL(3,2))"
    return f"if({distance} < 100, {value_sql} * {weight}, NULL)"


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's n, minimum, one column per percentile (such as p50), and maximum."""
    rank_predicates = [
        f"{_hundredths_from_percentile(p)} < 100" for p in (0, *percentiles, 100)
    ]
    percentile_exprs = [
        f"sum({percentile_contribution('value', p)}) AS p{p}" for p in percentiles
    ]
    agg_exprs = [
        "max(n) AS n",
        "min(value) AS minimum",
        *percentile_exprs,
        "max(value) AS maximum",
    ]
    ranked_values = values_at_ranks(df, by, value_col, " OR ".join(rank_predicates))
    return ranked_values.groupBy(*by).agg(*map(F.expr, agg_exprs))


def quantile_boundaries(
    df: DataFrame, by: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Return a `limits` array per group: the maximum of each of `num_bins` equal-frequency bins."""
    is_bin_boundary = f"(band * n - 1) div {num_bins} BETWEEN first_rank AND last_rank"
    matching_bins = f"filter(sequence(1, {num_bins}), band -> {is_bin_boundary})"
    return (
        values_at_ranks(df, by, value_col, f"size({matching_bins}) > 0")
        .selectExpr("*", f"explode({matching_bins})")
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list("value")).alias("limits"))
    )


def _hundredths_from_percentile(
    percentile: int, first_rank: str = "first_rank", last_rank: str = "last_rank"
) -> str:
    position = f"(n - 1) * {percentile}"
    return f"greatest(({first_rank}) * 100 - {position}, {position} - ({last_rank}) * 100, 0)"
