"""Align and convert source rows to a target schema."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, StringType, StructType

from ledgerdock.functions.columns import as_schema, with_column_evaluated_once
from ledgerdock.functions.convert import is_lossless_cast, convert
from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import field_of, named_struct, names_where

CONVERTED = "_converted"
FAILED_COLUMNS = "_failed_columns"
ALL_COLUMNS_VALID = f"size({FAILED_COLUMNS}) = 0"

_MISSING_COLUMN = ("NULL", NullType())


class ConformResult(NamedTuple):
    """Valid and rejected rows. Every input row is in exactly one of the two DataFrames."""

    good: DataFrame
    rejected: DataFrame


def conform_rows(
    df: DataFrame, schema: StructType | str, formats: Formats | None = None
) -> ConformResult:
    """Split `df` into rows converted to `schema` and rows that fail conversion.

    Columns are matched by name case-insensitively, and missing ones are null. A row is rejected
    if any value cannot be parsed or would be altered, for example by rounding. Empty strings are
    treated as null in non-string columns. Rejected rows keep all their raw values, plus the
    `_failed_columns` array.
    """
    validated_df = check_rows(df, schema, formats)
    return ConformResult(
        good=validated_df.where(ALL_COLUMNS_VALID).select(f"{CONVERTED}.*"),
        rejected=validated_df.where(f"NOT {ALL_COLUMNS_VALID}").drop(CONVERTED),
    )


def check_rows(
    df: DataFrame,
    schema: StructType | str,
    formats: Formats | None = None,
    within: str | None = None,
) -> DataFrame:
    """Add `_converted` (a struct of the row converted to `schema`) and `_failed_columns`.

    The source values are the columns of `df`, or the fields of its struct column `within`.
    """
    formats = formats or Formats()
    source_schema = df.schema[within].dataType if within else df.schema
    source_fields = {field.name.lower(): field for field in source_schema}
    values: dict[str, str] = {}
    try_casts: dict[str, str] = {}
    failure_conditions: dict[str, str] = {}
    for target in as_schema(schema):
        name, field = target.name, source_fields.get(target.name.lower())
        raw, raw_type = (
            (field_of(within, field.name), field.dataType) if field else _MISSING_COLUMN
        )
        if is_lossless_cast(raw_type, target.dataType):
            values[name] = convert(raw, raw_type, target.dataType, formats)
            continue
        try_casts[name] = convert(raw, raw_type, target.dataType, formats)
        values[name] = field_of("_attempts", name)
        has_value = (
            f"{raw} != ''" if isinstance(raw_type, StringType) else f"{raw} IS NOT NULL"
        )
        failure_conditions[name] = f"{values[name]} IS NULL AND {has_value}"
    return with_column_evaluated_once(
        df, "_attempts", named_struct(try_casts)
    ).selectExpr(
        "* EXCEPT (_attempts)",
        f"{named_struct(values)} AS {CONVERTED}",
        f"{names_where(failure_conditions)} AS {FAILED_COLUMNS}",
    )
