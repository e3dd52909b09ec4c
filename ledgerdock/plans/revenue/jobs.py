"""Jobs that run the `analytics.revenue` reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.analytics import revenue
from ledgerdock.analytics.customers import customer_versions
from ledgerdock.plans.conventions import read_ledger_and_customers
from ledgerdock.sources.datasets import CUSTOMER_UPDATES, CUSTOMERS, LEDGER, NATIONS


def filtered_transactions(
    spark: SparkSession, data_dir: str, year: int = 2000, min_amount: int = 250_000
) -> DataFrame:
    """Return high-value completed transactions for the given year."""
    return revenue.filter_transactions(
        LEDGER.read(spark, data_dir), year, "F", min_amount
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, active customers and revenue per month."""
    return revenue.monthly_activity(LEDGER.read(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue change and a running total."""
    return revenue.monthly_trend(LEDGER.read(spark, data_dir))


def segment_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by segment and year, with subtotals."""
    return revenue.segment_year_rollup(*read_ledger_and_customers(spark, data_dir))


def balance_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue share by customer balance band: negative, low, high or unknown."""
    return revenue.balance_band_share(*read_ledger_and_customers(spark, data_dir))


def priority_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by normalized priority number and label."""
    return revenue.priority_breakdown(LEDGER.read(spark, data_dir))


def nation_status_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each nation's revenue by transaction status and rank nations within each region."""
    tables = [dataset.read(spark, data_dir) for dataset in (LEDGER, CUSTOMERS, NATIONS)]
    return revenue.nation_status_pivot(*tables)


def segment_revenue_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly revenue by the customer's segment as of each transaction."""
    customers = CUSTOMERS.read(spark, data_dir)
    updates = CUSTOMER_UPDATES.read(spark, data_dir)
    versions = customer_versions(customers, updates, "segment")
    return revenue.segment_revenue_as_of(LEDGER.read(spark, data_dir), versions)


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and 99th percentile of amounts per segment."""
    return revenue.amount_percentiles(*read_ledger_and_customers(spark, data_dir))
