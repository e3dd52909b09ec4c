"""Approximate aggregation and machine learning jobs over the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.analytics import churn, clusters, estimates, forecast
from ledgerdock.functions.columns import text_columns
from ledgerdock.operators.profiling import estimate_cardinality
from ledgerdock.plans.conventions import read_ledger_and_customers
from ledgerdock.sources.datasets import LEDGER, STAGING
from ledgerdock.tables.database import Database


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate active customers by month, year and overall."""
    sketches = estimates.monthly_customer_sketches(LEDGER.read(spark, data_dir))
    sketch_table = Database.scratch(spark, "sketches").store(
        "monthly_customers", sketches
    )
    return estimates.approx_active_customers(sketch_table.read())


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate column cardinality per batch to distinguish keys from categorical columns."""
    staged = STAGING.read(spark, data_dir)
    return estimate_cardinality(staged, text_columns(staged), ["batch_id"])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount for each month."""
    return estimates.approx_amount_quantiles(LEDGER.read(spark, data_dir))


def approx_heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 1% of all transactions."""
    return estimates.approx_heavy_customers(LEDGER.read(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    return clusters.cluster_customers(LEDGER.read(spark, data_dir))


def churn_prediction(spark: SparkSession, data_dir: str, year: int = 1999) -> DataFrame:
    """Return next-year churn probability and actual outcome for each customer active in `year`."""
    return churn.predict_churn(LEDGER.read(spark, data_dir), year)


def daily_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2001, 7, 1),
    last_day: date = date(2001, 7, 31),
) -> DataFrame:
    """Return forecast and actual daily revenue per segment over a date range."""
    ledger, customers = read_ledger_and_customers(spark, data_dir)
    return forecast.daily_revenue_forecast(ledger, customers, first_day, last_day)
