"""Hot key detection, and skew-aware joins and aggregations."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    estimate_task_count,
)

# A key with fewer rows than this will not overload a task, regardless of its share of the data.
HOT_KEY_MIN_ROWS_SETTING = "spark.ledgerdock.hotKeyMinRows"
MIN_HOT_KEY_ROWS = 50_000

MAX_HOT_KEYS = 10_000
_SKETCHES_PER_MERGE = 256


def find_frequent_values(
    df: DataFrame, value: Column, min_share: float, counters: int
) -> DataFrame:
    """Return the non-null values found in at least `min_share` of rows: value, rows, total_rows.

    A single scan builds a frequent-items sketch per partition, and only sketches are shuffled.
    The error in `rows` is at most `total_rows / counters`; `total_rows` is exact.
    """
    values = df.select(value.alias("value")).where("value IS NOT NULL")
    # Store the total row count under a null item so it is aggregated with the other counts.
    total_count_entry = F.expr("array(named_struct('item', NULL, 'count', count(*)))")
    top_k = F.expr(f"approx_top_k(value, {2 * counters}, {8 * counters})")
    top_counts = (
        values.withColumn(
            "merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE)
        )
        .groupBy("merge")
        .agg(F.concat(top_k, total_count_entry).alias("counts"))
        .select(F.inline("counts"))
        .groupBy(F.col("item").alias("value"))
        .agg(F.sum("count").alias("rows"))
        .orderBy(F.desc("rows"))
        # At most this many values can reach min_share, even allowing for estimation error.
        .limit(int(2 / min_share) + 1)
    )
    return (
        top_counts.selectExpr(
            "collect_list(struct(value, rows)) FILTER (WHERE value IS NOT NULL) AS found",
            "max(rows) FILTER (WHERE value IS NULL) AS total_rows",
        )
        .select(F.inline("found"), "total_rows")
        .where(F.col("rows") >= F.col("total_rows") * min_share)
    )


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    at_most: int | None = None,
    tasks: int | None = None,
) -> Column | None:
    """Return a predicate matching the keys whose row count exceeds the average per task.

    Returns None if there are no hot keys. Null keys are treated like any other. The estimate only
    selects the execution strategy for a key; callers process all rows either way. `at_most` is an
    upper bound on rows per key, and the scan is skipped if it is low enough. `tasks` defaults to
    the session's shuffle partition count.
    """
    spark = df.sparkSession
    num_partitions = min(tasks or get_shuffle_partitions(spark), MAX_HOT_KEYS // 2)
    min_rows = int(spark.conf.get(HOT_KEY_MIN_ROWS_SETTING, str(MIN_HOT_KEY_ROWS)))
    if at_most is not None and at_most < min_rows:
        return None
    # Cast so that the predicate matches the same keys in a table with different key types.
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(df.schema[key].dataType) for key in keys]
    )
    frequent_hashes = find_frequent_values(
        df, key_hash, 1 / num_partitions, counters=4 * num_partitions
    )
    hot_hashes = [
        row.value for row in frequent_hashes.collect() if row.rows >= min_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    reducer: Callable[[DataFrame], DataFrame],
    thin_out: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply `reducer`, which must process each key independently, to high-cardinality data.

    A standard aggregation holds a fixed fraction of all keys in each task, before and after the
    shuffle. This instead counts the rows and shuffles them once, unaggregated, into as many tasks
    as needed. Hot keys and input that fits in one task use standard map-side aggregation. They are
    first passed through `thin_out`, which must not change the result of `reducer`.
    """
    tasks = estimate_task_count(df.sparkSession, df.count())
    if tasks == 1:
        return reducer(thin_out(df))
    is_hot = find_hot_keys(df, keys, tasks=tasks)
    if is_hot is None:
        return reducer(df.repartition(tasks, *keys))
    hot_result = reducer(thin_out(df.where(is_hot)))
    return reducer(df.where(~is_hot).repartition(tasks, *keys)).unionByName(hot_result)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    at_most: int | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table of any size with one row per join key.

    A small lookup is broadcast in full. Otherwise only its hot keys (at most MAX_HOT_KEYS) are
    broadcast, so rows with those keys avoid the shuffle and the rest use a shuffle join.
    See `find_hot_keys` for `at_most`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    on = list(on)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), on, how)
    is_hot = find_hot_keys(df, on, at_most)
    if is_hot is None:
        return df.join(lookup, on, how)
    hot_result = df.where(is_hot).join(F.broadcast(lookup.where(is_hot)), on, how)
    return df.where(~is_hot).join(lookup, on, how).unionByName(hot_result)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Inner join with salting for keys that are skewed on either or both sides.

    Keys matching `is_hot`, from `find_hot_keys`, are salted across a two-dimensional task grid:
    each left row is replicated along one grid row, and each right row along one grid column.
    """
    if is_hot is None:
        return left.join(right, list(on))
    grid_size = F.when(
        is_hot, math.isqrt(get_shuffle_partitions(left.sparkSession)) + 1
    ).otherwise(1)

    def add_salt(df: DataFrame, hashed_col: str, exploded_col: str) -> DataFrame:
        salted = df.withColumn(hashed_col, F.pmod(F.hash("*"), grid_size))
        return salted.withColumn(
            exploded_col, F.explode(F.sequence(F.lit(0), grid_size - 1))
        )

    salt_cols = ["_grid_row", "_grid_column"]
    return (
        add_salt(left, *salt_cols)
        .join(add_salt(right, *salt_cols[::-1]), [*on, *salt_cols])
        .drop(*salt_cols)
    )
