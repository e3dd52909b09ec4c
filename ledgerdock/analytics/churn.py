"""Churn prediction: which customers active in one year will make no purchase in the next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerdock.analytics.customers import purchases_with_date
from ledgerdock.storage import materialize

# Training period lengths in months. Shorter periods provide labels when the ledger has little
# history, and capture how churn varies with period length.
_PERIOD_MONTHS = (12, 6, 3)

# Customer features as of the end of a period. The second to last is the most predictive: the
# expected number of purchases since the last one, at the customer's historical purchase rate.
_FEATURES = (
    "silent_days / (30 * months)",
    "log1p(silent_days)",
    "log1p(purchases)",
    "log1p(purchases_so_far * 30 * months / (active_days + silent_days + 90))",
    "log1p(silent_days * purchases_so_far / (active_days + 90))",
    "ln(months)",
)


def predict_churn(ledger: DataFrame, year: int) -> DataFrame:
    """Return churn_probability and the actual `churned` label for each customer active in `year`.

    Trains a logistic regression on all years, half-years and quarters whose labels were known at
    the end of `year`. Later rows determine `churned` but do not leak into the prediction.
    """
    cutoff = 12 * (year + 1)
    periods = materialize(
        build_customer_periods(ledger).where(F.col("end") <= cutoff), "customer_periods"
    )
    probability = _fit_churn_model(
        periods.where(F.col("end") + F.col("months") <= cutoff)
    )
    scoring_df = periods.where((F.col("end") == cutoff) & (F.col("months") == 12))
    return scoring_df.select(
        "customer_id", "churned", probability.alias("churn_probability")
    )


def build_customer_periods(ledger: DataFrame) -> DataFrame:
    """Build one row per customer and active period, with end-of-period metrics and a churn label.

    `months` is the period length, and `end` is its end in months since year 0. A customer has
    churned if they make no purchase in the next period of the same length.
    """
    purchases = purchases_with_date(ledger).withColumn(
        "months", F.explode(F.lit(list(_PERIOD_MONTHS)))
    )
    month_index = "12 * year(transaction_date) + month(transaction_date) - 1"
    totals = purchases.groupBy(
        "customer_id",
        "months",
        F.expr(f"(({month_index}) div months + 1) * months AS end"),
    ).agg(
        F.count("*").alias("purchases"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    period_window = Window.partitionBy("customer_id", "months").orderBy("end")
    is_retained = (
        F.lead("end").over(period_window).eqNullSafe(F.col("end") + F.col("months"))
    )
    end_date = (
        F.add_months(
            F.make_date(F.lit(0), F.lit(1), F.lit(1)), F.col("end").cast("int")
        )
        - 1
    )
    return totals.select(
        "customer_id",
        "months",
        "end",
        "purchases",
        F.sum("purchases").over(period_window).alias("purchases_so_far"),
        F.datediff(end_date, "last_date").alias("silent_days"),
        F.datediff("last_date", F.min("first_date").over(period_window)).alias(
            "active_days"
        ),
        (~is_retained).alias("churned"),
    )


def _fit_churn_model(history: DataFrame) -> Column:
    """Fit the model and return it as a Column expression over `build_customer_periods` rows."""
    n_rows, n_churned = history.selectExpr("count(*)", "count_if(churned)").first()
    if n_churned in (0, n_rows):
        # Training needs both classes. Fall back to the probability of no purchases in the next
        # period, given the observed purchase count and a constant but unknown purchase rate.
        return F.pow(0.5, F.col("purchases"))
    features = [F.expr(feature) for feature in _FEATURES]
    training_df = history.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(churned) AS label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
