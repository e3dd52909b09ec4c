"""Jobs that run a single import step over all batches and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.columns import text_columns
from ledgerdock.ingest import conform
from ledgerdock.ingest.headers import compare_folder_headers, header_columns
from ledgerdock.ingest.inference import find_type_blockers, infer_types_by
from ledgerdock.ingest.resent import find_duplicate_files
from ledgerdock.plans.conventions import (
    BRANCH_COLUMNS,
    BRANCH_FORMATS,
    TRANSACTION_COLUMNS,
    TYPED_COLUMNS_SCHEMA,
    TYPED_COLUMN_NAMES,
    read_branch_records,
    read_customer_files,
    read_staged_rows,
    read_transaction_files,
)
from ledgerdock.sources.datasets import CSV_FILES, CUSTOMER_UPLOADS, STAGING
from ledgerdock.sources.series import UNKNOWN_FILE
from ledgerdock.sources.verification import detect_encodings


def read_source(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse transaction records into string fields, resolving columns by each file's header.

    Records with the wrong field count are flagged as malformed, or fail the job if `strict` is set.
    """
    columns = (*TRANSACTION_COLUMNS, "receipt", "note")
    records = read_transaction_files(spark, data_dir).read(columns, strict)
    known_file_records = records.where(~F.col("fault").eqNullSafe(UNKNOWN_FILE))
    return known_file_records.select("record_id", "file_id", "is_malformed", "fields.*")


def check_folder_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's header with that of the first file in its folder.

    `headers.read_folder` rejects any folder reported here as not readable.
    """
    return compare_folder_headers(CSV_FILES.read(spark, data_dir))


def check_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's encoding and whether the default or declared one would corrupt it.

    `import_table` requires an explicit encoding for files that are not default_safe.
    """
    uploads = CUSTOMER_UPLOADS.read(spark, data_dir)
    return detect_encodings(uploads).drop("file_name", "encoding", "content")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that repeat an earlier file and would create duplicate rows if imported."""
    return find_duplicate_files(read_transaction_files(spark, data_dir))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each uploaded file's header fields to column names and flag name collisions."""
    return header_columns(read_customer_files(spark, data_dir)).withColumnRenamed(
        "file_id", "upload_id"
    )


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each string column in each staged batch."""
    staged = STAGING.read(spark, data_dir)
    return infer_types_by(staged, text_columns(staged), ["batch_id"])


def find_type_inference_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged columns where a few invalid values block type inference, with an example each."""
    staged = STAGING.read(spark, data_dir)
    return find_type_blockers(staged, text_columns(staged), ["batch_id"])


def infer_local_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per branch using the branches' locale-specific formats."""
    records = read_branch_records(spark, data_dir).where("NOT is_malformed")
    fields = records.select(F.col("file_id").alias("branch"), "fields.*")
    return infer_types_by(fields, BRANCH_COLUMNS, ["branch"], BRANCH_FORMATS)


def conform_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row either cast to the target schema or with its invalid values."""
    schema = f"row_id bigint, {TYPED_COLUMNS_SCHEMA}, receipt string, currency string"
    valid_rows, rejected_rows = conform.conform_rows(
        read_staged_rows(spark, data_dir), schema
    )
    failed_columns = F.col(conform.FAILED_COLUMNS)
    failed_values = [
        F.when(F.array_contains(failed_columns, name), F.col(name))
        for name in TYPED_COLUMN_NAMES
    ]
    rejection_details = rejected_rows.select(
        "row_id",
        F.lit(False).alias("is_good"),
        F.array_join(failed_columns, ",").alias("failed_columns"),
        F.concat_ws("|", *failed_values).alias("failed_values"),
    )
    return rejection_details.unionByName(
        valid_rows.withColumn("is_good", F.lit(True)), allowMissingColumns=True
    )
