"""A monthly summary table that is refreshed incrementally by partition."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.measures import month_of, timestamp_ntz_literal
from ledgerdock.functions.sql import typed_literal
from ledgerdock.tables.database import Database
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import Table, replace_partitions


def store_monthly_summary(database: Database, name: str, ledger: DataFrame) -> Table:
    """Write n_transactions, n_customers and exact revenue to a table partitioned by month."""
    summary_df = _aggregate_by_month(
        _with_month(ledger), since=F.lit(None).cast("timestamp_ntz")
    )
    return database.store(name, summary_df, Partitioning("month"))


def refresh_monthly_summary(
    summary: Table, ledger: DataFrame, since: datetime
) -> DataFrame:
    """Recompute the months that have rows recorded at or after `since`, and return the summary.

    Distinct customer counts are not additive, so affected months are recomputed in full, which
    also makes the refresh idempotent. rows_added counts a month's rows recorded from `since` on.
    It is stored with the `refreshed_since` of the last refresh that updated the month.
    """
    dated_df = _with_month(ledger)
    start = timestamp_ntz_literal(since)
    if months := summary.partitioning.touched_by(
        dated_df.where(F.col("recorded_at") >= start)
    ):
        # A filter on the date can be pushed down to the scan; one on the derived month cannot.
        recent_df = dated_df.where(f"transaction_date >= {typed_literal(min(months))}")
        affected_df = recent_df.where(summary.partitioning.among(months))
        replace_partitions(summary, _aggregate_by_month(affected_df, start), months)
    rows_added = F.when(
        F.col("refreshed_since") == start, F.col("rows_added")
    ).otherwise(0)
    return summary.read().withColumn("rows_added", rows_added).drop("refreshed_since")


def _with_month(ledger: DataFrame) -> DataFrame:
    dated_df = ledger.where("transaction_date IS NOT NULL")
    return dated_df.withColumn("month", month_of("transaction_date"))


def _aggregate_by_month(df: DataFrame, since: Column) -> DataFrame:
    return df.groupBy("month").agg(
        F.count("*").alias("n_transactions"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("amount").alias("revenue"),
        F.count_if(F.col("recorded_at") >= since).alias("rows_added"),
        since.alias("refreshed_since"),
    )
