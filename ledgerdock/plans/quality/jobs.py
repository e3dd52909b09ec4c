"""Data profiling and audit jobs over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.analytics import audits
from ledgerdock.functions.columns import text_columns
from ledgerdock.ingest.conform import conform_rows
from ledgerdock.operators import join_discovery
from ledgerdock.operators.compare import audit_duplicate_keys
from ledgerdock.operators.profiling import explain_rejections, profile_columns
from ledgerdock.plans.conventions import (
    CHANGE_ORDER,
    TYPED_COLUMNS_SCHEMA,
    read_ledger_and_customers,
)
from ledgerdock.sources.datasets import CORRECTIONS, CUSTOMERS, LEDGER, NATIONS, STAGING
from ledgerdock.tables.merge import get_latest_per_key


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: missing values, distinct count, lengths and mode."""
    staged = STAGING.read(spark, data_dir)
    return profile_columns(staged, text_columns(staged))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize why values would be rejected, with examples, as feedback for each batch's sender."""
    return explain_rejections(
        STAGING.read(spark, data_dir), TYPED_COLUMNS_SCHEMA, ["batch_id"]
    )


def find_join_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key and non-key join columns across ledger, customers and nations, with row counts."""
    tables = {
        dataset.name: dataset.read(spark, data_dir)
        for dataset in (LEDGER, CUSTOMERS, NATIONS)
    }
    return join_discovery.find_join_columns(tables)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction ids and report whether their rows are identical or conflicting."""
    return audit_duplicate_keys(LEDGER.read(spark, data_dir), "transaction_id")


def find_duplicate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales with different ids, which deduplicating by id would miss."""
    return audits.find_duplicate_transactions(LEDGER.read(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly impact of pending corrections for approval before they are merged."""
    latest_corrections = get_latest_per_key(
        CORRECTIONS.read(spark, data_dir), ["transaction_id"], CHANGE_ORDER
    )
    return audits.correction_impact(LEDGER.read(spark, data_dir), latest_corrections)


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the transaction id sequence, which may indicate a missing batch."""
    return audits.transaction_id_gaps(LEDGER.read(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions whose customer id is null or not in the customer table."""
    return audits.orphan_transactions(*read_ledger_and_customers(spark, data_dir))


def reconcile_staging_with_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile valid staged rows with the ledger by transaction id."""
    staged = conform_rows(STAGING.read(spark, data_dir), TYPED_COLUMNS_SCHEMA).good
    return audits.reconcile_with_ledger(staged, LEDGER.read(spark, data_dir))


def late_entry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entry delays per month and the revenue recorded after month-end close."""
    return audits.late_entry_report(LEDGER.read(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts for each customer, which are likely data entry errors."""
    return audits.amount_outliers(LEDGER.read(spark, data_dir))
