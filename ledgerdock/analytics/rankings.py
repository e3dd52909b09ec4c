"""Customer rankings: top customers, ABC classification and RFM scoring."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerdock.analytics.customers import purchases_with_date, purchases_with_amount
from ledgerdock.functions.measures import as_double, ratio, sum_or_zero
from ledgerdock.operators.ordered import OrderedGroups
from ledgerdock.operators.quantiles import quantile_boundaries
from ledgerdock.storage import materialize


def top_customers(
    ledger: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top registered customers by revenue, breaking ties by lowest id."""
    sort_order = [F.desc("revenue"), F.asc("customer_id")]
    top = (
        _revenue_by_customer(ledger)
        .join(customers, "customer_id")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    position = F.row_number().over(Window.orderBy(*sort_order))
    ranked = top.withColumn("position", position)
    return ranked.select(
        "position", "customer_id", "customer_name", as_double("revenue")
    )


def abc_revenue_classes(
    ledger: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers with positive revenue and assign each an ABC class.

    The class depends on the cumulative revenue share of all higher-ranked customers: A if it is
    below `a_percent`, B if it is below `b_percent`, and C otherwise.
    """
    revenue = F.col("revenue")
    positive_revenue = (
        _revenue_by_customer(ledger)
        .where(revenue > 0)
        .withColumn("descending", -revenue)
    )
    ranked = (
        OrderedGroups.single(positive_revenue, ["descending", "customer_id"])
        .with_running_sums(position=F.lit(1), cumulative=revenue)
        .with_totals(total=revenue)
        .rows()
    )
    scaled_prior_sum = (F.col("cumulative") - revenue) * 100
    total = F.col("total")
    revenue_class = (
        F.when(scaled_prior_sum < total * a_percent, "A")
        .when(scaled_prior_sum < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "customer_id",
        "position",
        as_double("revenue"),
        ratio(F.col("cumulative"), total).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def compute_rfm_metrics(ledger: DataFrame) -> DataFrame:
    """Compute recency_days, frequency and exact revenue per customer.

    Recency is relative to the latest purchase date across all customers.
    """
    totals = (
        purchases_with_date(ledger)
        .groupBy("customer_id")
        .agg(
            F.unix_date(F.max("transaction_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            sum_or_zero("amount").alias("revenue"),
        )
    )
    totals = materialize(totals, "behaviour")
    (as_of_day,) = totals.agg(F.max("last_day")).first()
    recency = (F.lit(as_of_day).cast("int") - F.col("last_day")).alias("recency_days")
    return totals.select("customer_id", recency, "frequency", "revenue")


def rfm_scores(ledger: DataFrame, bands: int = 5) -> DataFrame:
    """Score each customer from 1 to `bands` on recency, frequency and revenue.

    The score is 1 + floor(bands * W / N), where W of the N customers are strictly worse. This
    equals one plus the number of quantile boundaries the customer exceeds, so comparing against
    a few exact boundaries avoids a global ranking.
    """
    rfm = compute_rfm_metrics(ledger)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("revenue"),
    }
    unpivoted = rfm.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    bounds = defaultdict(
        list, quantile_boundaries(unpivoted, ["score"], "merit", bands).collect()
    )

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > bound).cast("int") for bound in bounds[name]), F.lit(1)
        )

    scored = rfm.withColumns({name: compute_score(name) for name in metrics})
    return scored.withColumn("revenue", as_double("revenue"))


def _revenue_by_customer(ledger: DataFrame) -> DataFrame:
    return (
        purchases_with_amount(ledger)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("revenue"))
    )
