"""Data profiling for raw string columns before import."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerdock.functions.columns import as_schema, unpivot_columns
from ledgerdock.functions.convert import rejection_reason, type_name
from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import literal, named_struct, quote
from ledgerdock.sizing import repartition_small_input

# 2**14 registers give a sketch of at most 8 KiB, with a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14


def distinct_sketch(value_sql: str) -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values that can be stored and merged."""
    return f"hll_sketch_agg({value_sql}, {_SKETCH_REGISTER_BITS})"


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's name, position, data_type, row_count and non_null_count in one scan."""
    stats_exprs = [
        f"struct({literal(field.name)}, {position}, {literal(type_name(field.dataType))}, "
        f"count(*), count({quote(field.name)}))"
        for position, field in enumerate(df.schema, 1)
    ]
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS described").selectExpr(
        "inline(described) AS (column_name, position, data_type, row_count, non_null_count)"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string column, with exact row, null and empty-string counts.

    For non-empty values, also reports the distinct count, minimum and maximum length, and most
    frequent value. Ties resolve to the smallest value.
    """
    frequencies = (
        unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    # Add a zero count per column so that every column is reported even when the input is empty.
    zero_counts = df.sparkSession.sql(
        "SELECT explode(:columns) AS column_name, 0L AS n", {"columns": list(columns)}
    )
    profile = (
        frequencies.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
            F.expr("sum(if(value = '', n, 0)) AS empty_count"),
            F.expr("count_if(value != '') AS distinct_count"),
            F.expr("min(length(value)) FILTER (WHERE value != '') AS min_length"),
            F.expr("max(length(value)) FILTER (WHERE value != '') AS max_length"),
            F.expr(
                "min(struct(-n AS rarity, value)) FILTER (WHERE value != '') AS top"
            ),
        )
    )
    top_value_cols = {
        "top_value": F.col("top.value"),
        "top_count": -F.col("top.rarity"),
    }
    return profile.withColumns(top_value_cols).drop("top")


def estimate_cardinality(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the non-empty count (n_values) and approx_distinct per group and string column."""

    def build_counts_sql(name: str) -> str:
        value_sql = f"nullif({quote(name)}, '')"
        estimate_sql = f"least(hll_sketch_estimate({distinct_sketch(value_sql)}), count({value_sql}))"
        return f"struct({literal(name)}, count({value_sql}), {estimate_sql})"

    # Keep all column sketches in one row per group: with many groups, Spark sorts the input.
    estimates = df.groupBy(*by).agg(
        F.expr(f"array({', '.join(map(build_counts_sql, columns))}) AS counts")
    )
    return estimates.selectExpr(
        *by, "inline(counts) AS (column_name, n_values, approx_distinct)"
    )


def explain_rejections(
    df: DataFrame,
    schema: StructType | str,
    by: Sequence[str],
    formats: Formats | None = None,
) -> DataFrame:
    """Count the values that would fail conversion to `schema`, per group, column_name and reason.

    `example` is the smallest rejected value. A row can be counted under multiple columns.
    """
    formats = formats or Formats()

    def build_check_sql(field: StructField) -> str:
        quoted_name = quote(field.name)
        reason = rejection_reason(quoted_name, field.dataType, formats)
        return named_struct(
            {"column_name": literal(field.name), "reason": reason, "value": quoted_name}
        )

    checks_sql = ", ".join(map(build_check_sql, as_schema(schema)))
    return (
        repartition_small_input(df)
        .selectExpr(*by, f"inline(array({checks_sql}))")
        .where("reason IS NOT NULL")
        .groupBy(*by, "column_name", "reason")
        .agg(F.count("*").alias("n_values"), F.min("value").alias("example"))
    )
