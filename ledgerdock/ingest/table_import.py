"""Single-step table import: read a source, add any missing columns, and load the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerdock.errors import RejectedRowsError
from ledgerdock.functions.convert import is_lossless_cast
from ledgerdock.functions.formats import Formats
from ledgerdock.functions.sql import literal, quote
from ledgerdock.ingest.conform import (
    ALL_COLUMNS_VALID,
    CONVERTED,
    FAILED_COLUMNS,
    check_rows,
)
from ledgerdock.ingest.inference import infer_types
from ledgerdock.ingest.naming import derive_columns
from ledgerdock.session import run_concurrently
from ledgerdock.sources.files import read_source
from ledgerdock.storage import materialize
from ledgerdock.tables.merge import append_missing
from ledgerdock.tables.table import (
    Table,
    add_missing_columns,
    load_rows,
    validate_load_mode,
)


def import_table(
    table: Table,
    path: str,
    format: str = "csv",
    mode: str = "append",
    rename: Mapping[str, str] | None = None,
    formats: Formats | None = None,
    **options,
) -> DataFrame:
    """Import the files at `path` and return the table's rows.

    Existing columns keep their types. New columns are added with their source types or, for CSV,
    with types inferred from all their values. Every row is validated before writing: any
    undecodable byte, malformed record or invalid value leaves the table unchanged.
    """
    validate_load_mode(mode)
    source = derive_columns(read_source(table.spark, path, format, **options), rename)
    is_csv = format.lower() == "csv"
    declared_names = {name.lower() for name in table.schema.fieldNames()}
    new_columns_df = source.selectExpr(
        [quote(c) for c in source.columns if c.lower() not in declared_names]
    )
    needs_conversion = is_csv or not _can_skip_validation(source.schema, table.schema)

    # Type inference reads every record and picks types compatible with all values, so it also
    # validates the new columns. Only declared columns need a separate validation scan.
    new_columns_schema = (
        infer_types(new_columns_df, formats) if is_csv else new_columns_df.schema
    )
    if needs_conversion and new_columns_df.columns != source.columns:
        _validate(table, source, formats)

    schema = add_missing_columns(table, new_columns_schema)
    typed_df = (
        _convert_to_schema(source, schema, formats) if needs_conversion else source
    )
    return load_rows(table, typed_df, mode)


def import_new_rows(
    table: Table,
    source: DataFrame,
    key: str,
    order: Sequence[str],
    set_aside: Table,
    formats: Formats | None = None,
) -> DataFrame:
    """Append source rows whose key is not yet in the table and return the table's rows.

    Only the first row by `order` is appended for each new key, so the import is idempotent. Rows
    with an invalid value or a null key are appended to the `set_aside` quarantine table with
    their raw values and a rejection reason, also without duplicates.
    """
    is_null_key = f"{CONVERTED}.{quote(key)} IS NULL"
    reason = f"CASE WHEN NOT {ALL_COLUMNS_VALID} THEN 'rejected' WHEN {is_null_key} THEN 'no_key' END"
    checked_df = check_rows(source, table.schema, formats).selectExpr(
        "*", f"{reason} AS _reason"
    )
    checked_df = materialize(checked_df, "checked_rows")
    valid_df = checked_df.where("_reason IS NULL").select(f"{CONVERTED}.*")
    invalid_df = checked_df.where("_reason IS NOT NULL").drop(CONVERTED)
    add_missing_columns(set_aside, invalid_df.schema)
    table_df, _ = run_concurrently(
        table.spark,
        lambda: append_missing(table, valid_df, [key], order),
        lambda: append_missing(set_aside, invalid_df, invalid_df.columns),
    )
    return table_df


def _can_skip_validation(source: StructType, declared_schema: StructType) -> bool:
    types = {field.name.lower(): field.dataType for field in declared_schema}
    return all(
        is_lossless_cast(field.dataType, types.get(field.name.lower(), field.dataType))
        for field in source
    )


def _validate(table: Table, source: DataFrame, formats: Formats | None) -> None:
    schema = table.schema
    names = schema.fieldNames()
    count_exprs = [
        f"count_if(array_contains({FAILED_COLUMNS}, {literal(name)}))" for name in names
    ]
    failure_counts = check_rows(source, schema, formats).selectExpr(count_exprs).first()
    if failures := {name: count for name, count in zip(names, failure_counts) if count}:
        raise RejectedRowsError(table.name, failures)


def _convert_to_schema(
    source: DataFrame, schema: StructType, formats: Formats | None
) -> DataFrame:
    assert_valid = f"assert_true({ALL_COLUMNS_VALID}, 'the source changed after validation') IS NULL"
    return (
        check_rows(source, schema, formats).where(assert_valid).select(f"{CONVERTED}.*")
    )
