"""Approximate aggregations that use bounded-size sketches to avoid expensive shuffles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.analytics.customers import purchases_with_date
from ledgerdock.functions.measures import month_of
from ledgerdock.operators.profiling import distinct_sketch
from ledgerdock.operators.skew import find_frequent_values


def monthly_customer_sketches(ledger: DataFrame) -> DataFrame:
    """Build one compact row per month for storage: month, n_transactions and an HLL sketch."""
    sketch = F.expr(distinct_sketch("customer_id"))
    return (
        purchases_with_date(ledger)
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.count("*").alias("n_transactions"), sketch.alias("sketch"))
    )


def approx_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall (`all`) from monthly sketches."""
    periods = F.expr(
        "array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')"
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_transactions").alias("n_transactions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
        )
    )


def approx_amount_quantiles(
    ledger: DataFrame, percents: Sequence[int] = (50, 90, 99), sketch_size: int = 4_096
) -> DataFrame:
    """Estimate amount percentiles per month. Each estimate is an amount observed in that month.

    At the default sketch size, the rank error is below 0.07% with 99% confidence.
    """
    # A KLL sketch over integer cents returns observed amounts; percentile_approx casts to double.
    sketch = F.expr(f"kll_sketch_agg_bigint(bigint(amount * 100), {sketch_size})")
    map_args = ", ".join(
        f"{p}, kll_sketch_get_quantile_bigint(sketch, {p / 100}D)" for p in percents
    )
    return (
        ledger.where("transaction_date IS NOT NULL AND amount IS NOT NULL")
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.count("*").alias("n_amounts"), sketch.alias("sketch"))
        .selectExpr(
            "month", "n_amounts", f"explode(map({map_args})) AS (percent, cents)"
        )
        .selectExpr(
            "month",
            "percent",
            "n_amounts",
            "CAST(cents * 0.01 AS DECIMAL(18,2)) AS approx_amount",
        )
    )


def approx_heavy_customers(
    ledger: DataFrame, min_share: float = 0.01, n_counters: int = 1_000
) -> DataFrame:
    """Find heavy hitters: all customers with at least `min_share` of the transactions.

    The count error is at most total_transactions / `n_counters`. The threshold is lowered by the
    same margin, so customers just below it may also be returned.
    """
    if min_share * n_counters <= 1:
        raise ValueError("too few counters to find so small a share")
    heavy_hitters = find_frequent_values(
        ledger, F.col("customer_id"), min_share - 1 / n_counters, n_counters
    )
    return heavy_hitters.toDF(
        "customer_id", "approx_transactions", "total_transactions"
    )
