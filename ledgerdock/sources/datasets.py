"""Input tables for the built-in jobs, each a Parquet file or directory under a data directory.

Explicit schemas document what the jobs expect, avoid a schema inference job on every read, and
allow the same tables to be read as streams.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Dataset:
    """An input table, stored as `<data_dir>/<name>.parquet`."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


# Transactions as entered. IDs are not unique, and refunds have negative amounts.
LEDGER = Dataset(
    "txn_ledger",
    "transaction_id bigint, customer_id bigint, transaction_date date, amount decimal(18,2), "
    "status string, priority string, receipt string, note string, recorded_at timestamp_ntz",
)

# Customer master data, one row per customer_id.
CUSTOMERS = Dataset(
    "customer_master",
    "customer_id bigint, customer_name string, nation_id bigint, balance decimal(18,2), "
    "segment string, parent_id bigint, email string, phones array<string>, "
    "address struct<city: string, postcode: string>",
)

# Nation lookup table, one row per nation_id.
NATIONS = Dataset(
    "nation_codes", "nation_id bigint, nation_name string, region_name string"
)

# CSV exports of transactions, one row per file, and their unparsed records.
CSV_FILES = Dataset(
    "txn_csv_files",
    "file_id bigint, folder string, file_name string, header_line string, "
    "received_at timestamp_ntz",
)
CSV_RECORDS = Dataset(
    "txn_csv_records", "record_id bigint, file_id bigint, raw_text string"
)

# Raw customer CSV uploads, with the encoding declared by the sender.
CUSTOMER_UPLOADS = Dataset(
    "customer_csv_files",
    "upload_id bigint, file_name string, encoding string, content binary",
)

# Unparsed records from branches that use locale-specific number and date formats.
BRANCH_RECORDS = Dataset(
    "txn_local_records", "record_id bigint, branch string, raw_text string"
)

# Staged batches, split into fields but not yet cast to their target types.
STAGING = Dataset(
    "txn_staging",
    "row_id bigint, batch_id bigint, transaction_id string, customer_id string, "
    "transaction_date string, amount string, status string, priority string, receipt string, "
    "note string, online string, posted_at string, bank_ref string",
)

# CDC feeds. Each row is a full after-image and may be delivered more than once.
CORRECTIONS = Dataset(
    "txn_corrections",
    "change_id bigint, transaction_id bigint, customer_id bigint, transaction_date date, "
    "amount decimal(18,2), status string, priority string, is_deleted boolean, "
    "changed_at timestamp_ntz",
)
CUSTOMER_UPDATES = Dataset(
    "customer_updates",
    "update_id bigint, customer_id bigint, customer_name string, nation_id bigint, "
    "balance decimal(18,2), segment string, changed_at timestamp_ntz",
)
