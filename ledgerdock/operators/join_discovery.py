"""Discover candidate join keys across tables from overlapping column values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ledgerdock.functions.columns import unpivot_columns, column


def find_join_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ordered pair of BIGINT or STRING columns that share a value.

    Columns are named `table.column`. Values are compared as strings; nulls and empty strings
    count as missing. source_values and shared_values are distinct counts, and row_coverage is the
    fraction of non-missing source rows with a match. target_is_key is true if the target has no
    missing or duplicate values. join_rows is the inner join's row count, or null on BIGINT overflow.

    Each table is scanned once and no join is run: a value's per-column counts are collected into
    a single row, regardless of its frequency.
    """
    counts = reduce(
        DataFrame.union, map(_unpivot_join_candidates, tables, tables.values())
    )
    counts = counts.groupBy("value", F.col("column_name").alias("name")).count()
    columns_by_value = counts.groupBy("value").agg(
        F.expr("collect_list((name, count)) AS columns")
    )
    source_count = F.col("source.count")
    pairs = (
        columns_by_value.selectExpr(
            "value IS NOT NULL AS is_value", "columns", "explode(columns) AS source"
        )
        .withColumn("target", F.explode("columns"))
        .where("is_value OR source = target")
        .groupBy(
            F.expr("source.name AS source_column"),
            F.expr("target.name AS target_column"),
        )
        .agg(
            F.count_if("is_value").alias("shared_values"),
            F.sum(F.when(F.col("is_value"), source_count)).alias("covered_rows"),
            F.sum(source_count).alias("all_rows"),
            F.sum(source_count.cast("decimal(19,0)") * F.col("target.count")).alias(
                "join_rows"
            ),
        )
    )

    # Each column's self-pair holds its totals. These windows process only one row per column pair.
    def self_pair_metric(partition_col: str, metric_sql: str):
        return F.expr(
            f"max(if(source_column = target_column, {metric_sql}, NULL))"
        ).over(Window.partitionBy(partition_col))

    return pairs.select(
        "source_column",
        "target_column",
        self_pair_metric("source_column", "shared_values").alias("source_values"),
        "shared_values",
        (
            F.col("covered_rows") / self_pair_metric("source_column", "covered_rows")
        ).alias("row_coverage"),
        self_pair_metric("target_column", "shared_values = all_rows").alias(
            "target_is_key"
        ),
        F.col("join_rows").try_cast("bigint"),
    ).where("source_column != target_column")


def _unpivot_join_candidates(name: str, table: DataFrame) -> DataFrame:
    candidates = table.select(
        [
            F.nullif(column(field.name).cast("string"), F.lit("")).alias(
                f"{name}.{field.name}"
            )
            for field in table.schema
            if isinstance(field.dataType, LongType | StringType)
        ]
    )
    return unpivot_columns(candidates, candidates.columns)
