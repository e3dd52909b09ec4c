"""Shared job conventions: column types, source formats and readers for raw inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerdock.functions.columns import column, empty_text_to_null
from ledgerdock.functions.formats import Formats
from ledgerdock.ingest.record_import import Origin
from ledgerdock.sizing import repartition_small_input
from ledgerdock.sources.datasets import (
    BRANCH_RECORDS,
    CSV_FILES,
    CSV_RECORDS,
    CUSTOMER_UPLOADS,
    CUSTOMERS,
    LEDGER,
    STAGING,
)
from ledgerdock.sources.series import CsvLayout, SplitFiles, WholeFiles, read_headerless

# Non-string transaction columns, in the order in which failures are reported.
TYPED_COLUMNS_SCHEMA = "transaction_id bigint, customer_id bigint, transaction_date date, amount decimal(18,2)"
TYPED_COLUMN_NAMES = ("transaction_id", "customer_id", "transaction_date", "amount")
TRANSACTION_COLUMNS = (*TYPED_COLUMN_NAMES, "status", "priority")

# Lineage columns for imported rows. No header name starts with a space, so these cannot collide.
ORIGIN = Origin(file_column=" file", record_column=" record")

# Some sources use a Russian header for the customer name column.
UPLOAD_LAYOUT = CsvLayout(rename={"имя": "customer_name"}, allow_unnamed=True)

# Branches send records without a header, such as `17;204;31.01.2020;7 040,50;00123;`.
BRANCH_COLUMNS = (*TYPED_COLUMN_NAMES, "receipt", "note")
BRANCH_SEPARATOR = ";"
BRANCH_FORMATS = Formats(
    decimal_mark=",",
    grouping_mark=" ",
    date_pattern="dd.MM.yyyy",
    timestamp_pattern=None,
)

# Sort order for changes to the same transaction; the latest change takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def file_id(name: str = "file_id") -> Column:
    """Return the source file ID column for rows imported with ORIGIN."""
    return column(ORIGIN.file_column).alias(name)


def source_record_id(name: str = "record_id") -> Column:
    """Return the source record ID column for rows imported with ORIGIN."""
    return column(ORIGIN.record_column).alias(name)


def read_ledger_and_customers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the typed ledger and customer tables used by most reports."""
    return LEDGER.read(spark, data_dir), CUSTOMERS.read(spark, data_dir)


def read_transaction_files(
    spark: SparkSession, data_dir: str, layout: CsvLayout | None = None
) -> SplitFiles:
    """Read the transaction CSV exports."""
    return SplitFiles.of(
        CSV_FILES.read(spark, data_dir), CSV_RECORDS.read(spark, data_dir), layout
    )


def read_customer_files(spark: SparkSession, data_dir: str) -> WholeFiles:
    """Read the uploaded customer files, using upload_id as file_id."""
    uploads = CUSTOMER_UPLOADS.read(spark, data_dir).withColumnRenamed(
        "upload_id", "file_id"
    )
    return WholeFiles.of(uploads, UPLOAD_LAYOUT)


def read_branch_records(
    spark: SparkSession, data_dir: str, separator: str = BRANCH_SEPARATOR
) -> DataFrame:
    """Read branch records and split them into fields, using the branch as file_id."""
    records = BRANCH_RECORDS.read(spark, data_dir).withColumnRenamed(
        "branch", "file_id"
    )
    return read_headerless(records, BRANCH_COLUMNS, separator)


def read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table, converting empty strings to null."""
    return empty_text_to_null(repartition_small_input(STAGING.read(spark, data_dir)))
