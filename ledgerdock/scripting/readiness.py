"""Validate that tables are non-empty and have the required columns before a script runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.errors import NotReadyError
from ledgerdock.functions.sql import literal, quote
from ledgerdock.tables.table import quote_table_name


def check_ready(
    spark: SparkSession,
    required_columns: Mapping[str, Sequence[str]],
    database: str | None = None,
) -> DataFrame:
    """Report on each required column: table_name, column_name, row_count, non_null_count, status.

    Status is one of missing_table, missing_column, empty or ok, in that order of precedence.
    Unavailable counts are null. The check is read-only and scans each table once.
    """
    if not required_columns or not all(required_columns.values()):
        raise ValueError("name at least one table, and at least one column for each")
    reports = [
        _check_table(spark, database, name, columns)
        for name, columns in required_columns.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def require_ready(
    spark: SparkSession,
    required_columns: Mapping[str, Sequence[str]],
    database: str | None = None,
) -> None:
    """Raise NotReadyError listing every failure unless `check_ready` reports all columns as ok."""
    report = check_ready(spark, required_columns, database).select(
        "table_name", "column_name", "status"
    )
    failures = [
        "{}.{}: {}".format(*row) for row in report.collect() if row.status != "ok"
    ]
    if failures:
        raise NotReadyError("the tables are not ready: " + "; ".join(failures))


def _check_table(
    spark: SparkSession, database: str | None, table_name: str, columns: Sequence[str]
) -> DataFrame:
    quoted_name = quote_table_name(
        f"{database}.{table_name}" if database else table_name
    )
    table_exists = spark.catalog.tableExists(quoted_name)
    df = spark.table(quoted_name) if table_exists else spark.sql("SELECT 1").select()
    columns_by_lower_name = {column.lower(): column for column in df.columns}
    row_count = "count(*)" if table_exists else "bigint(NULL)"

    def build_check_expr(column_name: str) -> str:
        if resolved_name := columns_by_lower_name.get(column_name.lower()):
            non_null_count = f"count({quote(resolved_name)})"
            status = "if(count(*) = 0, 'empty', 'ok')"
        else:
            non_null_count = "bigint(NULL)"
            status = literal("missing_column" if table_exists else "missing_table")
        field_exprs = [
            literal(table_name),
            literal(column_name),
            row_count,
            non_null_count,
            status,
        ]
        return f"struct({', '.join(field_exprs)})"

    check_results = df.selectExpr(
        f"array({', '.join(map(build_check_expr, columns))}) AS findings"
    )
    return check_results.selectExpr(
        "inline(findings) AS (table_name, column_name, row_count, non_null_count, status)"
    )
