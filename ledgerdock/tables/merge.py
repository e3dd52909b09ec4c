"""Table write operations: CDC merge, upsert and insert-if-absent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.columns import column
from ledgerdock.operators.key_filter import split_by_keys, anti_join_by_keys
from ledgerdock.storage import materialize
from ledgerdock.tables.table import (
    Table,
    append_rows,
    load_rows,
    replace_partitions,
    sync_committed_revisions,
)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    duplicate_count_col: str | None = None,
) -> DataFrame:
    """Return the latest row per key by `order`. Nulls sort first; other columns break ties.

    If set, `duplicate_count_col` holds the number of rows dropped for each key. Uses an aggregate
    instead of a window so that rows are reduced to one per key and partition before the shuffle.
    """
    latest_row = F.max(_build_ordering_struct(df, keys, order)).alias("_row")
    counts = (
        [(F.count("*") - 1).alias(duplicate_count_col)] if duplicate_count_col else []
    )
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row, *counts)
    return latest_df.select(
        *_unpack_row_struct(df, keys),
        *([duplicate_count_col] if duplicate_count_col else []),
    )


def merge_changes(
    table: Table,
    changes_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    delete_flag_col: str = "is_deleted",
) -> DataFrame:
    """Merge a change feed of inserts, updates and deletes, and return the table's rows.

    The latest change per key by `order` replaces all existing rows for that key, or removes them
    if it is a delete. Feed columns missing from the table are not stored. The merge is idempotent.
    The table's partition value must be derivable from the keys alone.
    """
    latest_df = materialize(get_latest_per_key(changes_df, keys, order), "changes")
    return rewrite_affected_partitions(
        table,
        latest_df.select(*keys),
        lambda target_df: apply_changes(target_df, latest_df, keys, delete_flag_col),
    )


def apply_changes(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    delete_flag_col: str = "is_deleted",
) -> DataFrame:
    """Apply changes to `target_df` with `merge_changes` semantics. Expects one change per key."""
    upserts_df = changes_df.where(~column(delete_flag_col).eqNullSafe(True)).select(
        [column(name) for name in changes_df.columns if name in target_df.columns]
    )
    unchanged_df = anti_join_by_keys(target_df, changes_df.select(*keys), keys)
    merged_df = unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
    return merged_df.select(*map(column, target_df.columns))


def upsert_rows(
    table: Table, updates_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert into a table with unique keys, and return the table's rows.

    The latest update per key by `order` overwrites only the columns present in the feed, even
    with nulls. The table also stores the `order` columns, so updates older than the existing row
    are ignored. The table's partition value must be derivable from the keys alone.
    """
    update_cols = [name for name in updates_df.columns if name not in keys]
    latest_df = get_latest_per_key(updates_df, keys, order).select(
        *keys,
        F.struct(*map(column, update_cols)).alias("_new"),
        F.struct(*order).alias("_version"),
    )

    def apply_updates(target_df: DataFrame) -> DataFrame:
        is_newer = F.col("_version") >= F.struct(*order)
        update_exprs = {
            name: F.when(is_newer, F.col("_new")[name]).otherwise(column(name))
            for name in update_cols
        }
        joined_df = target_df.join(latest_df, list(keys), "full")
        return joined_df.withColumns(update_exprs).drop("_new", "_version")

    return rewrite_affected_partitions(table, updates_df.select(*keys), apply_updates)


def append_missing(
    table: Table, source_df: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """Append the first row by `order` for each key not yet in the table, using null-safe equality.

    Retries never create duplicates, even after a partial write. Only the partitions of the source
    keys are scanned, so the partition value must be derivable from the keys alone. Almost all
    non-matching target rows are filtered out before the shuffle.
    """
    key_columns = [column(key) for key in keys]
    target_df, partitions = read_affected_partitions(
        table, source_df.select(key_columns)
    )
    matched_df, _ = split_by_keys(target_df.select(key_columns), source_df, keys)
    aggregates = [F.count("_is_stored").alias("_stored")]
    if len(source_df.columns) > len(keys):
        aggregates.append(
            F.min(_build_ordering_struct(source_df, keys, order)).alias("_row")
        )
    combined_df = source_df.unionByName(
        matched_df.withColumn("_is_stored", F.lit(True)), allowMissingColumns=True
    )
    missing_df = combined_df.groupBy(key_columns).agg(*aggregates).where("_stored = 0")
    return append_rows(
        table, missing_df.select(_unpack_row_struct(source_df, keys)), partitions
    )


def rewrite_affected_partitions(
    table: Table, source_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite the partitions affected by `source_df` by applying `transform` to their rows.

    Other partitions are neither read nor written. An unpartitioned table is fully overwritten.
    """
    target_df, partitions = read_affected_partitions(table, source_df)
    if partitions is None:
        return load_rows(table, transform(target_df), "overwrite")
    if not partitions:
        return table.read()
    return replace_partitions(table, transform(target_df), partitions)


def read_affected_partitions(
    table: Table, source_df: DataFrame
) -> tuple[DataFrame, list | None]:
    """Return the affected partitions' rows and values, or all rows and None if unpartitioned."""
    if table.partitioning is None:
        return table.read(), None
    sync_committed_revisions(table)
    partitions = table.partitioning.touched_by(source_df)
    return table.read().where(table.partitioning.among(partitions)), partitions


def _build_ordering_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    tiebreaker_cols = [name for name in df.columns if name not in (*keys, *order)]
    return F.struct(*map(column, (*order, *tiebreaker_cols)))


def _unpack_row_struct(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    row = F.col("_row")
    return [
        column(name) if name in keys else row[name].alias(name) for name in df.columns
    ]
