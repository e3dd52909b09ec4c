"""Infer column types from all values, without sampling.

Each value is reduced to its kind and digit counts. These statistics are aggregated with
`bit_or` and `max`, so a single scan covers any number of columns and groups, the shuffle is
minimal, and the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import IntFlag, auto

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ledgerdock.functions.columns import (
    unpivot_columns,
    text_columns,
    with_column_evaluated_once,
)
from ledgerdock.functions.convert import parse_text
from ledgerdock.functions.formats import Formats
from ledgerdock.operators.skew import join_lookup
from ledgerdock.sizing import repartition_small_input
from ledgerdock.storage import materialize


class ValueKind(IntFlag):
    """The detected type of a string value. ZERO_PADDED is combined with INTEGER or DECIMAL."""

    BOOLEAN = auto()
    INTEGER = auto()
    DECIMAL = auto()
    ZERO_PADDED = auto()
    DATE = auto()
    TIMESTAMP = auto()
    TEXT = auto()


def infer_types(df: DataFrame, formats: Formats | None = None) -> StructType:
    """Infer a schema for `df`, giving each STRING column the first type that fits all its values.

    The order is BOOLEAN, BIGINT, DECIMAL(18,s), DECIMAL(38,s), DATE, TIMESTAMP_NTZ, STRING, where
    s is the maximum scale. Columns with zero-padded numbers or no values stay STRING.
    """
    inferred = {}
    if columns := text_columns(df):
        rows = infer_types_by(df, columns, by=(), formats=formats).collect()
        inferred = {
            row.column_name: DataType.fromDDL(row.inferred_type) for row in rows
        }
    return StructType(
        [
            StructField(field.name, inferred.get(field.name, field.dataType))
            for field in df.schema
        ]
    )


def infer_types_by(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    formats: Formats | None = None,
) -> DataFrame:
    """Infer types per group, returning `by`, column_name, inferred_type and non_null_count."""
    summaries = summarize_values(
        unpivot_columns(repartition_small_input(df), columns, by), by, formats
    )
    return summaries.selectExpr(
        *by, "column_name", f"{narrowest_type()} AS inferred_type", "non_null_count"
    )


def find_type_blockers(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    min_percent: int = 80,
    formats: Formats | None = None,
) -> DataFrame:
    """Find columns that stay STRING although at least `min_percent` of values share another kind.

    Returns, per group and column_name: usual_kind (NUMBER, BOOLEAN, DATE or TIMESTAMP), n_values,
    n_blocking (the count of non-conforming values) and example (the smallest of those values).
    """
    if not 50 < min_percent <= 100:
        raise ValueError("min_percent must be a majority")
    formats = formats or Formats()
    keys = [*by, "column_name"]
    values = unpivot_columns(repartition_small_input(df), columns, by).where(
        "value != ''"
    )
    mixed_type_df = (
        _with_kind_names(values, formats)
        .groupBy(*keys, F.col("kind_name").alias("usual_kind"))
        .count()
        .withColumn("n_values", F.sum("count").over(Window.partitionBy(keys)))
        .where("usual_kind != 'TEXT' AND count < n_values")
        .where(f"count * 100 >= n_values * {min_percent}")
        .drop("count")
    )
    # Finding examples in a second scan avoids sorting every value in the first.
    candidates_df = join_lookup(
        values, materialize(mixed_type_df, "blocked_columns"), keys
    )
    return (
        _with_kind_names(candidates_df, formats)
        .where("kind_name != usual_kind")
        .groupBy(mixed_type_df.columns)
        .agg(F.count("*").alias("n_blocking"), F.min("value").alias("example"))
    )


def summarize_values(
    values: DataFrame, by: Sequence[str], formats: Formats | None = None
) -> DataFrame:
    """Profile `value` per group and `column_name` for `narrowest_type` and `all_values_parse_as`."""
    formats = formats or Formats()
    return (
        _with_numeric_parts(values, formats)
        .groupBy(*by, "column_name")
        .agg(
            F.expr(f"bit_or({_value_kind_expr(formats)}) AS kinds"),
            F.expr("count_if(value != '') AS non_null_count"),
            F.expr("max(octet_length(whole)) AS written_digits"),
            F.expr("max(octet_length(fraction)) AS written_scale"),
            F.expr("max(octet_length(significant)) AS needed_digits"),
            F.expr(
                "max(octet_length(trim(TRAILING '0' FROM fraction))) AS needed_scale"
            ),
        )
    )


def narrowest_type() -> str:
    """Select the first type that preserves all values as written, for a `summarize_values` row."""
    is_numeric = _has_only_kinds(ValueKind.INTEGER | ValueKind.DECIMAL)
    precision = "written_digits + written_scale"
    return f"""
        CASE
          WHEN non_null_count = 0 THEN 'STRING'
          WHEN {_has_only_kinds(ValueKind.BOOLEAN)} THEN 'BOOLEAN'
          WHEN {_has_only_kinds(ValueKind.INTEGER)} THEN 'BIGINT'
          WHEN {is_numeric} AND {precision} <= 18 THEN 'DECIMAL(18,' || written_scale || ')'
          WHEN {is_numeric} AND {precision} <= 38 THEN 'DECIMAL(38,' || written_scale || ')'
          WHEN {_has_only_kinds(ValueKind.DATE)} THEN 'DATE'
          WHEN {_has_only_kinds(ValueKind.TIMESTAMP)} THEN 'TIMESTAMP_NTZ'
          ELSE 'STRING'
        END"""


def all_values_parse_as(target: str) -> str:
    """Check from a `summarize_values` row whether `parse_text` can parse all values as `target`.

    `target` is a SQL expression evaluating to a `narrowest_type` result; null means STRING.
    """
    precision, scale = (
        f"int(regexp_extract_all({target}, '[0-9]+', 0)[{n}])" for n in (0, 1)
    )
    return f"""
        CASE
          WHEN kinds IS NULL THEN true
          WHEN {target} = 'BOOLEAN' THEN {_has_only_kinds(ValueKind.BOOLEAN)}
          WHEN {target} = 'BIGINT' THEN {_has_only_kinds(ValueKind.INTEGER | ValueKind.ZERO_PADDED)}
          WHEN {target} = 'DATE' THEN {_has_only_kinds(ValueKind.DATE)}
          WHEN {target} = 'TIMESTAMP_NTZ' THEN {_has_only_kinds(ValueKind.TIMESTAMP)}
          WHEN {target} LIKE 'DECIMAL%' THEN
            {_has_only_kinds(ValueKind.INTEGER | ValueKind.DECIMAL | ValueKind.ZERO_PADDED)}
            AND zeroifnull(needed_digits) <= {precision} - {scale}
            AND zeroifnull(needed_scale) <= {scale}
          ELSE true
        END"""


def _with_numeric_parts(values: DataFrame, formats: Formats) -> DataFrame:
    """Add the normalized form and the integer and fractional parts of each numeric `value`."""
    return values.selectExpr(
        "*",
        f"{formats.plain_number('value')} AS number",
        "trim(LEADING '-' FROM number) AS unsigned",
        "substring_index(unsigned, '.', 1) AS whole",
        "trim(LEADING '0' FROM whole) AS significant",
        "substr(unsigned, octet_length(whole) + 2) AS fraction",
    )


def _value_kind_expr(formats: Formats) -> str:
    def parses_as(target: DataType) -> str:
        return f"{parse_text('value', target, formats)} IS NOT NULL"

    # A failed try_cast is slow, so check the 64-bit range by comparing digit strings.
    limit = f"if(number LIKE '-%', '{2**63}', '{2**63 - 1}')"
    in_range = f"octet_length(significant) <= if(significant <= {limit}, 19, 18)"
    return f"""
        CASE
          WHEN value IS NULL OR value = '' THEN 0
          WHEN number IS NOT NULL THEN
            if(fraction = '' AND {in_range}, {ValueKind.INTEGER}, {ValueKind.DECIMAL})
            | if(whole LIKE '0%' AND whole != '0', {ValueKind.ZERO_PADDED}, 0)
          WHEN {parses_as(DateType())} THEN {ValueKind.DATE}
          WHEN {parses_as(TimestampNTZType())} THEN {ValueKind.TIMESTAMP}
          WHEN {parses_as(BooleanType())} THEN {ValueKind.BOOLEAN}
          ELSE {ValueKind.TEXT}
        END"""


def _with_kind_names(values: DataFrame, formats: Formats) -> DataFrame:
    kind_name_expr = f"""
        CASE
          WHEN kind IN ({ValueKind.INTEGER}, {ValueKind.DECIMAL}) THEN 'NUMBER'
          WHEN kind = {ValueKind.BOOLEAN} THEN 'BOOLEAN'
          WHEN kind = {ValueKind.DATE} THEN 'DATE'
          WHEN kind = {ValueKind.TIMESTAMP} THEN 'TIMESTAMP'
          ELSE 'TEXT'
        END AS kind_name"""
    classified_df = with_column_evaluated_once(
        _with_numeric_parts(values, formats), "kind", _value_kind_expr(formats)
    )
    return classified_df.selectExpr("*", kind_name_expr)


def _has_only_kinds(allowed: ValueKind) -> str:
    return f"((kinds | {allowed}) = {allowed})"
