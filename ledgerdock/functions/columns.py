"""DataFrame column helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerdock.functions.sql import quote


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.expr(quote(name))


def as_schema(schema: StructType | str | None) -> StructType:
    """Normalize a StructType or DDL string to a StructType; None gives an empty schema."""
    if isinstance(schema, str):
        return StructType.fromDDL(schema)
    return schema or StructType()


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the STRING columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def empty_text_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every STRING column."""
    exprs = {
        name: f"nullif({quote(name)}, '') AS {quote(name)}" for name in text_columns(df)
    }
    return df.selectExpr([exprs.get(name, quote(name)) for name in df.columns])


def with_column_evaluated_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive SQL expression as a column that is evaluated only once per row.

    With a plain `withColumn`, predicate pushdown copies the expression into each later filter on
    the column. Those filters are not pushed below an `explode`, even of a single-element array.
    """
    return df.selectExpr("*", f"explode(array({expr})) AS {quote(name)}")


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns to long format: `by`, `column_name`, `value`."""
    return df.unpivot(
        list(by), [column(name) for name in columns], "column_name", "value"
    )
