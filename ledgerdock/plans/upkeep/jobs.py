"""Jobs that write a table and then merge into, append to, deduplicate or summarize it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.analytics.customers import customer_versions
from ledgerdock.analytics.summaries import (
    refresh_monthly_summary,
    store_monthly_summary,
)
from ledgerdock.functions.measures import as_double, timestamp_ntz_literal
from ledgerdock.ingest.table_import import import_new_rows
from ledgerdock.operators.compare import label_changes
from ledgerdock.operators.history import validity_periods
from ledgerdock.plans.conventions import (
    CHANGE_ORDER,
    TRANSACTION_COLUMNS,
    read_staged_rows,
)
from ledgerdock.sources.datasets import CORRECTIONS, CUSTOMER_UPDATES, CUSTOMERS, LEDGER
from ledgerdock.tables.database import Database
from ledgerdock.tables.merge import get_latest_per_key, merge_changes, upsert_rows
from ledgerdock.tables.table import add_missing_columns


def merge_transaction_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the ledger table and return it, with change_id set on corrected rows."""
    database = Database.scratch(spark, "corrections")
    table = database.store_by_id(
        "transaction", LEDGER.read(spark, data_dir), "transaction_id"
    )
    add_missing_columns(table, "change_id bigint")
    corrections = CORRECTIONS.read(spark, data_dir)
    merged = merge_changes(table, corrections, ["transaction_id"], CHANGE_ORDER)
    return merged.select(*TRANSACTION_COLUMNS, "change_id")


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the customer table and return each row with its change type."""
    customers = CUSTOMERS.read(spark, data_dir)
    updates = CUSTOMER_UPDATES.read(spark, data_dir)
    table = Database.scratch(spark, "upsert").store_by_id(
        "customer", customers, "customer_id"
    )
    add_missing_columns(table, updates.schema)
    upserted = upsert_rows(table, updates, ["customer_id"], ["changed_at", "update_id"])
    value_columns = ["customer_name", "nation_id", "balance", "segment"]
    current_customers = upserted.select("customer_id", *value_columns, "changed_at")
    return label_changes(customers, current_customers, "customer_id", value_columns)


def append_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append staged transactions not already in the ledger table and return the appended rows."""
    database = Database.scratch(spark, "append_new")
    table = database.store("transaction", LEDGER.read(spark, data_dir))
    add_missing_columns(table, "row_id bigint")
    quarantine = database.create_table("set_aside")
    staged = read_staged_rows(spark, data_dir)
    updated_ledger = import_new_rows(
        table, staged, "transaction_id", ["row_id"], quarantine
    )
    return updated_ledger.where("row_id IS NOT NULL").select(
        *TRANSACTION_COLUMNS, "row_id"
    )


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest record for each transaction, with a count of the duplicates dropped."""
    order_columns = [
        "recorded_at",
        "amount",
        "customer_id",
        "transaction_date",
        "status",
        "priority",
    ]
    latest = get_latest_per_key(
        LEDGER.read(spark, data_dir), ["transaction_id"], order_columns, "rows_dropped"
    )
    table = Database.scratch(spark, "repair").store("transaction", latest)
    return table.read().select(*TRANSACTION_COLUMNS, "recorded_at", "rows_dropped")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an SCD Type 2 history of each customer's segment and nation."""
    tracked_columns = ["segment", "nation_id"]
    customers = CUSTOMERS.read(spark, data_dir)
    updates = CUSTOMER_UPDATES.read(spark, data_dir)
    versions = customer_versions(customers, updates, *tracked_columns)
    history = validity_periods(versions, "customer_id", tracked_columns)
    return Database.scratch(spark, "history").store("customer_history", history).read()


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2001, 1, 1)
) -> DataFrame:
    """Summarize rows recorded before `since` by month, then refresh the months with new rows."""
    ledger = LEDGER.read(spark, data_dir)
    initial_rows = ledger.where(F.col("recorded_at") < timestamp_ntz_literal(since))
    summary = store_monthly_summary(
        Database.scratch(spark, "refresh"), "monthly_revenue", initial_rows
    )
    return refresh_monthly_summary(summary, ledger, since).select(
        "month", "n_transactions", "n_customers", as_double("revenue"), "rows_added"
    )
