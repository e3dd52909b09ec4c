"""Revenue reports by time period and customer attribute."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerdock.functions.measures import (
    as_double,
    in_years,
    month_of,
    ratio,
    sum_or_zero,
)
from ledgerdock.functions.sql import matches_whole
from ledgerdock.operators.history import join_as_of
from ledgerdock.operators.quantiles import exact_percentiles
from ledgerdock.operators.skew import join_lookup


def filter_transactions(
    ledger: DataFrame, year: int, status: str, min_amount: Decimal | int
) -> DataFrame:
    """Return transactions in `year` with the given status and an amount of `min_amount` or more."""
    return ledger.where(
        in_years("transaction_date", year, year)
        & (F.col("status") == status)
        & (F.col("amount") >= min_amount)
    ).select(
        "transaction_id",
        "customer_id",
        "transaction_date",
        "amount",
        "status",
        "priority",
    )


def totals_by(ledger: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate n_transactions and exact revenue by `keys`, typically as a report's first step."""
    return ledger.groupBy(*keys).agg(
        F.count("*").alias("n_transactions"), F.sum("amount").alias("revenue")
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up `totals_by` output to a coarser grain."""
    return [
        F.sum("n_transactions").alias("n_transactions"),
        F.sum("revenue").alias("revenue"),
    ]


def monthly_activity(ledger: DataFrame) -> DataFrame:
    """Aggregate transaction count, distinct customers and revenue by month.

    Rows with a null date are grouped under a null month.
    """
    return ledger.groupBy(month_of("transaction_date").alias("month")).agg(
        F.count("*").alias("n_transactions"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("amount").cast("double").alias("revenue"),
    )


def monthly_trend(ledger: DataFrame) -> DataFrame:
    """Return monthly revenue with the previous non-empty month's revenue and a running total."""
    monthly_totals = (
        ledger.where("transaction_date IS NOT NULL")
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(sum_or_zero("amount").alias("total"))
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy("month")
    return monthly_totals.select(
        "month",
        F.col("total").cast("double").alias("revenue"),
        F.lag("total").over(month_window).cast("double").alias("previous_revenue"),
        F.sum("total").over(month_window).cast("double").alias("running_revenue"),
    )


def segment_year_rollup(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up registered customers' revenue by segment and year.

    Level 0 rows are per segment and year, level 1 per segment, and level 2 is the grand total.
    """
    yearly_totals = totals_by(
        ledger, "customer_id", F.year("transaction_date").alias("year")
    )
    return (
        yearly_totals.join(customers, "customer_id")
        .groupBy("segment", "year")
        .agg(*rollup_aggregates())
        # The rollup triples its input rows, so apply it after pre-aggregating.
        .rollup("segment", "year")
        .agg(F.bit_count(F.grouping_id()).alias("level"), *rollup_aggregates())
        .select("level", "segment", "year", "n_transactions", as_double("revenue"))
    )


def balance_band_share(
    ledger: DataFrame, customers: DataFrame, high_threshold: int = 5000
) -> DataFrame:
    """Compute revenue and its share by customer balance band: unknown, negative, low or high."""
    balance = F.col("balance")
    band = (
        F.when(balance.isNull(), "unknown")
        .when(balance < 0, "negative")
        .when(balance < high_threshold, "low")
        .otherwise("high")
    )
    band_totals = (
        totals_by(ledger, "customer_id")
        .join(customers, "customer_id")
        .groupBy(band.alias("band"))
        .agg(*rollup_aggregates())
    )
    # An unpartitioned window is safe here because there are at most four rows.
    share = ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()))
    return band_totals.withColumns(
        {"revenue": as_double("revenue"), "revenue_share": share}
    )


def priority_breakdown(ledger: DataFrame) -> DataFrame:
    """Count transactions by the number and lowercase label parsed from a priority like `2-HIGH`."""
    prefix = "trim(pieces[0])"
    has_number = f"size(pieces) = 2 AND {matches_whole(prefix, '[0-9]{1,9}')}"
    # Aggregate first so that each distinct priority string is parsed only once.
    return (
        ledger.groupBy("priority")
        .count()
        .withColumn("pieces", F.split("priority", "-", 2))
        .groupBy(
            F.expr(f"if({has_number}, int({prefix}), NULL) AS priority_number"),
            F.expr("nullif(lower(trim(element_at(pieces, -1))), '') AS priority_label"),
        )
        .agg(F.sum("count").alias("n_transactions"))
    )


def nation_status_pivot(
    ledger: DataFrame,
    customers: DataFrame,
    nations: DataFrame,
    statuses: Sequence[str] = ("F", "O", "P"),
) -> DataFrame:
    """Pivot every nation's revenue by status and rank the nations within each region.

    Statuses not listed in `statuses` are combined in revenue_other.
    """
    revenue_cols = [f"revenue_{status.lower()}" for status in statuses] + [
        "revenue_other"
    ]
    pivot_status = F.when(F.col("status").isin(*statuses), F.col("status")).alias(
        "status"
    )
    pivoted = (
        totals_by(ledger, "customer_id", pivot_status)
        .join(customers, "customer_id")
        .groupBy("nation_id")
        .pivot("status", [*statuses, None])
        .sum("revenue")
        .toDF("nation_id", *revenue_cols)
    )
    total = sum(F.zeroifnull(column) for column in revenue_cols)
    rank = F.rank().over(Window.partitionBy("region_name").orderBy(total.desc()))
    return (
        nations.join(pivoted, "nation_id", "left")
        .withColumn("region_rank", rank)
        .withColumns(
            {column: F.zeroifnull(column).cast("double") for column in revenue_cols}
        )
    )


def segment_revenue_as_of(ledger: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate revenue by year recorded and the customer's segment as of recorded_at.

    `versions` is the output of `customers.customer_versions`.
    """
    transactions = ledger.select("customer_id", "recorded_at", "amount")
    segment_history = versions.select("customer_id", "valid_from", "segment")
    enriched = join_as_of(transactions, segment_history, "customer_id", "recorded_at")
    totals = totals_by(enriched, F.year("recorded_at").alias("year"), "segment")
    return totals.withColumn("revenue", as_double("revenue"))


def amount_percentiles(
    ledger: DataFrame, customers: DataFrame, percents: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute exact, linearly interpolated amount percentiles for each customer segment."""
    amounts = ledger.where("amount IS NOT NULL").select("customer_id", "amount")
    enriched = join_lookup(
        amounts, customers.select("customer_id", "segment"), ["customer_id"]
    )
    return exact_percentiles(enriched, ["segment"], "amount", percents).select(
        "segment",
        F.col("n").alias("n_amounts"),
        F.col("minimum").alias("min_amount"),
        *[as_double(f"p{percent}") for percent in percents],
        F.col("maximum").alias("max_amount"),
    )
