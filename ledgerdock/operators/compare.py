"""Row comparison by key: duplicate audits within a table and change detection between tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.columns import column
from ledgerdock.functions.sql import names_where, quote
from ledgerdock.operators.skew import join_lookup
from ledgerdock.storage import materialize


def audit_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return n_rows, n_versions, kind and differing_columns for each duplicated non-null key.

    kind is "copy" if all rows are identical and "conflict" otherwise. Comparisons are null-safe.
    """
    # Find duplicate keys first to avoid comparing every column for rows with unique keys.
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
        .select(key)
    )
    duplicate_rows = join_lookup(
        df, materialize(duplicate_keys, "repeated_keys"), [key], "left_semi"
    )
    versions = duplicate_rows.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    differing_cols = names_where(
        {name: _has_multiple_values(quote(name)) for name in df.columns if name != key}
    )
    return versions.groupBy(key).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.expr("if(count(*) = 1, 'copy', 'conflict') AS kind"),
        F.expr(f"array_join({differing_cols}, ',') AS differing_columns"),
    )


def label_changes(
    before: DataFrame, after: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return `after` with an `action` column: inserted, updated or unchanged since `before`.

    Both inputs must have one row per key. Only `compare_cols` are compared, with null-safe equality.
    """
    values = F.struct(*compare_cols)
    action = (
        F.when(F.isnull("_before"), "inserted")
        .when(F.col("_before") == values, "unchanged")
        .otherwise("updated")
    )
    joined = after.join(before.select(key, values.alias("_before")), key, "left")
    return joined.withColumn("action", action).drop("_before")


def _has_multiple_values(col_name: str) -> str:
    return (
        f"min({col_name}) < max({col_name}) OR count({col_name}) NOT IN (0, count(*))"
    )
