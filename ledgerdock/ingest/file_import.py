"""Import a series of CSV files with all-or-nothing loading per file."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerdock.functions.convert import type_name
from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import literal, names_where
from ledgerdock.ingest.conform import FAILED_COLUMNS
from ledgerdock.ingest.record_import import (
    LOADED,
    MALFORMED,
    NO_ORIGIN,
    REJECTED,
    CheckedRecords,
    Origin,
    append_with_columns,
    check_series,
    new_header_names,
    with_text_columns,
)
from ledgerdock.ingest.series_types import types_by_first_file
from ledgerdock.operators.key_filter import anti_join_by_keys
from ledgerdock.sources.series import FileSeries
from ledgerdock.storage import materialize
from ledgerdock.tables.table import Table, add_missing_columns


def import_files(
    table: Table,
    series: FileSeries,
    log_table: Table,
    formats: Formats | None = None,
    origin: Origin = NO_ORIGIN,
    **log_columns: Column,
) -> DataFrame:
    """Append the files that pass validation; a failed file adds neither rows nor columns.

    New header names become STRING columns. One row per file is appended to `log_table` and
    returned: file_id, outcome, record_count, failed_columns and any extra `log_columns`. The
    outcome is the first that applies of undecodable, bad_header, malformed (a record has the wrong
    field count), rejected (a value fails type conversion) and loaded. Each record is parsed and
    converted once.
    """
    schema = table.schema
    headers = materialize(series.headers(), "headers")
    new_cols = new_header_names(headers, schema, origin)
    validated = check_series(
        series, with_text_columns(schema, new_cols), formats, origin
    ).settled()
    outcomes = _build_file_outcomes(headers, validated.records, schema).withColumns(
        log_columns
    )
    outcomes = materialize(outcomes, "outcomes")

    failed = outcomes.where(F.col("outcome") != LOADED).select("file_id")
    accepted = outcomes.where(F.col("outcome") == LOADED)
    cols_to_drop = new_cols.keys() - new_header_names(accepted, schema).keys()
    valid_df = CheckedRecords(
        anti_join_by_keys(validated.records, failed, ["file_id"]), origin
    ).good()
    outcomes = outcomes.drop("arrival", "names", "fault")
    append_with_columns(table, valid_df.drop(*cols_to_drop))
    append_with_columns(log_table, outcomes)
    return outcomes


def import_files_inferring_types(
    table: Table, series: FileSeries, log_table: Table, formats: Formats | None = None
) -> DataFrame:
    """Run `import_files`, inferring each new column's type from the first accepted file with it.

    Later files that do not conform to that type are rejected. Outcomes also include added_columns.
    """
    new_fields_by_file = types_by_first_file(series, table.schema, formats)
    add_missing_columns(
        table, StructType(list(chain.from_iterable(new_fields_by_file.values())))
    )
    added_columns = F.when(F.lit(False), F.array().cast("array<string>"))
    for file_id, fields in new_fields_by_file.items():
        definitions = [f"{field.name} {type_name(field.dataType)}" for field in fields]
        added_columns = added_columns.when(
            F.col("file_id") == file_id, F.lit(definitions)
        )
    return import_files(table, series, log_table, formats, added_columns=added_columns)


def _build_file_outcomes(
    headers: DataFrame, records: DataFrame, schema: StructType
) -> DataFrame:
    failure_conditions = {
        field.name: f"bool_or(array_contains({FAILED_COLUMNS}, {literal(field.name)}))"
        for field in schema
        if field.dataType != StringType()
    }
    file_stats = records.groupBy("file_id").agg(
        F.expr("count(*) AS record_count"),
        F.expr(f"bool_or(outcome = '{MALFORMED}') AS has_malformed"),
        F.expr(f"{names_where(failure_conditions)} AS failed_columns"),
    )
    outcome_expr = f"""
        CASE
          WHEN fault IS NOT NULL THEN fault
          WHEN has_malformed THEN '{MALFORMED}'
          WHEN size(failed_columns) > 0 THEN '{REJECTED}'
          ELSE '{LOADED}'
        END AS outcome"""
    return headers.join(file_stats, "file_id", "left").selectExpr(
        *headers.columns,
        outcome_expr,
        "zeroifnull(record_count) AS record_count",
        "coalesce(failed_columns, array()) AS failed_columns",
    )
