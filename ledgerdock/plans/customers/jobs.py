"""Jobs that run the `analytics` customer reports on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.analytics import accounts, customers, rankings
from ledgerdock.plans.conventions import read_ledger_and_customers
from ledgerdock.sources.datasets import CUSTOMERS, LEDGER


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's transaction count, revenue, and first and last transaction dates."""
    return customers.customer_summary(*read_ledger_and_customers(spark, data_dir))


def inactive_customers(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Return the customers with no purchases in the given year."""
    return customers.inactive_customers(
        *read_ledger_and_customers(spark, data_dir), year
    )


def steady_customers(
    spark: SparkSession, data_dir: str, first_year: int = 1998, last_year: int = 2000
) -> DataFrame:
    """Return the customers with a purchase in every year of the given range."""
    return customers.customers_active_every_year(
        *read_ledger_and_customers(spark, data_dir), first_year, last_year
    )


def customer_movement(
    spark: SparkSession, data_dir: str, year: int = 2000
) -> DataFrame:
    """Report which customers were retained, churned or acquired in the given year."""
    return customers.customer_retention_status(LEDGER.read(spark, data_dir), year)


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top customers by revenue."""
    return rankings.top_customers(*read_ledger_and_customers(spark, data_dir), count)


def largest_transactions(
    spark: SparkSession, data_dir: str, per_customer: int = 3
) -> DataFrame:
    """Return each customer's largest transactions."""
    return customers.largest_transactions(LEDGER.read(spark, data_dir), per_customer)


def above_own_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that exceed their customer's average amount."""
    return customers.transactions_above_customer_average(LEDGER.read(spark, data_dir))


def first_last_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's first and last transactions and longest gap between purchases."""
    return customers.first_last_transactions(LEDGER.read(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily, rolling 30-day and cumulative spend."""
    return customers.customer_running_spend(LEDGER.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention rate of each monthly cohort in each subsequent month."""
    return customers.cohort_retention(LEDGER.read(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary (RFM) quintiles."""
    return rankings.rfm_scores(LEDGER.read(spark, data_dir))


def abc_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and classify customers by revenue: A for the first 80%, B the next 15%, C the rest."""
    return rankings.abc_revenue_classes(LEDGER.read(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer records into identities using shared emails and phone numbers."""
    return accounts.customer_identity_groups(CUSTOMERS.read(spark, data_dir))


def account_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root account and its revenue including all descendants."""
    return accounts.account_tree_revenue(*read_ledger_and_customers(spark, data_dir))
