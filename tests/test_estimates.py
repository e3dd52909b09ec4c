"""Tests comparing sketches with exact counts and model predictions with held-out outcomes."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerdock.analytics.churn import predict_churn
from ledgerdock.analytics.clusters import cluster_customers
from ledgerdock.analytics.forecast import daily_revenue_forecast
from ledgerdock.plans.conventions import read_ledger_and_customers
from ledgerdock.plans.customers.jobs import rfm_scores
from ledgerdock.plans.estimates import jobs
from ledgerdock.plans.expected import load_expected_sql
from ledgerdock.sources.datasets import LEDGER
from tests.support import assert_same_rows, create_df, query_duckdb, get_sample_data_dir


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return get_sample_data_dir("sf0.1") if request.param == "sample" else awkward_dir


def query_exact_rows(sql: str, data_dir: str) -> list[tuple]:
    return query_duckdb(sql, data_dir)[1]


def assert_counts_are_close(
    estimated_rows: list[tuple], exact_rows: list[tuple]
) -> None:
    """Assert that rows match, allowing the trailing distinct count to be off by 5% or by 2."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated_rows, exact_rows)
    )
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - n) <= max(0.05 * n, 2) for key, n in exact_counts.items()
    )


def test_active_customers(spark, data_dir):
    sql = """
        SELECT period, count(*), count(DISTINCT customer_id)
        FROM (
          SELECT customer_id, unnest([day[:7], day[:4], 'all']) AS period
          FROM (SELECT customer_id, transaction_date::VARCHAR AS day FROM txn_ledger)
          WHERE customer_id IS NOT NULL AND day IS NOT NULL
        )
        GROUP BY period"""
    estimated = jobs.approx_active_customers(spark, data_dir).collect()
    assert_counts_are_close(estimated, query_exact_rows(sql, data_dir))


def test_column_cardinality(spark, data_dir):
    sql = """
        SELECT batch_id, name, count(nullif(value, '')), count(DISTINCT nullif(value, ''))
        FROM txn_staging
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id, batch_id))))
        GROUP BY ALL"""
    estimated = jobs.approx_column_cardinality(spark, data_dir).collect()
    assert_counts_are_close(estimated, query_exact_rows(sql, data_dir))
    assert all(
        min(row.n_values, 1) <= row.approx_distinct <= row.n_values for row in estimated
    )


def test_amount_quantiles(spark, data_dir):
    sql = """
        SELECT date_trunc('month', transaction_date)::DATE, list(amount ORDER BY amount)
        FROM txn_ledger WHERE transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL"""
    amounts = dict(query_exact_rows(sql, data_dir))
    rows = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(product(amounts, (50, 90, 99)))
    for month, percentile, n, amount in rows:
        min_rank = bisect_left(amounts[month], amount) + 1
        max_rank = bisect_right(amounts[month], amount)
        tolerance = 0.002 * n + 1
        assert n == len(amounts[month]) and min_rank <= max_rank
        assert min_rank - tolerance <= n * percentile / 100 <= max_rank + tolerance


def test_heavy_hitter_customers(spark, data_dir):
    sql = "SELECT customer_id, count(*) FROM txn_ledger WHERE customer_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(query_exact_rows(sql, data_dir))
    total = sum(exact_counts.values())
    rows = jobs.approx_heavy_hitter_customers(spark, data_dir).collect()
    assert {key for key, n in exact_counts.items() if n >= total / 100} <= {
        row[0] for row in rows
    }
    for customer_id, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[customer_id] >= total / 200
        assert abs(estimate - exact_counts[customer_id]) <= max(total / 1000, 1)


def test_clusters_have_lower_inertia_than_single_feature_quintiles(spark, data_dir):
    result = jobs.customer_clusters(spark, data_dir).collect()
    assert_same_rows(
        (row[:4] for row in result),
        (row[:4] for row in query_exact_rows(load_expected_sql(rfm_scores), data_dir)),
    )
    _, recency, frequency, revenue, labels = np.array(result).T
    features = np.column_stack(
        [recency, np.log1p(frequency), np.log1p(revenue.clip(0))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_inertia(groups: list[np.ndarray]) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    assert set(labels) == set(range(5))
    clusters = [features[labels == label] for label in range(5)]
    distances = [
        ((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters
    ]
    assert (np.argmin(distances, axis=0) == labels).mean() >= 0.9
    for feature in features.T:
        assert compute_inertia(clusters) < compute_inertia(
            np.array_split(features[feature.argsort()], 5)
        )


def test_identical_customers_share_one_cluster(spark):
    rows = [(customer_id, date(2000, 1, 1), Decimal(5)) for customer_id in range(3)]
    ledger_df = create_df(
        spark, "customer_id bigint, transaction_date date, amount decimal(18,2)", rows
    )
    assert [row.cluster for row in cluster_customers(ledger_df).collect()] == [0, 0, 0]


@pytest.mark.parametrize("first_year", [1995, 1999])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_churn_beats_constant_baseline_and_is_comparable_to_recency(
    spark, scale, first_year
):
    sql = """
        SELECT
          customer_id,
          NOT bool_or(year(transaction_date) = 2000),
          DATE '2000-01-01' - max(transaction_date) FILTER (year(transaction_date) = 1999)
            AS silence
        FROM txn_ledger WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING silence IS NOT NULL ORDER BY customer_id"""
    ground_truth = query_exact_rows(sql, get_sample_data_dir(scale))
    ledger_df = LEDGER.read(spark, get_sample_data_dir(scale)).where(
        F.year("transaction_date") >= first_year
    )
    predictions = sorted(predict_churn(ledger_df, 1999).collect())
    assert [row[:2] for row in predictions] == [row[:2] for row in ground_truth]
    (_, churned, recency_days), probability = (
        np.array(ground_truth).T,
        np.array(predictions)[:, 2],
    )

    def compute_roc_auc(scores: np.ndarray) -> float:
        ranks = pd.Series(scores).rank()[churned == 1]
        n_positives = churned.sum()
        return (ranks.mean() - (n_positives + 1) / 2) / (len(churned) - n_positives)

    assert ((probability >= 0) & (probability <= 1)).all()
    assert ((probability - churned) ** 2).mean() < churned.var()
    assert compute_roc_auc(probability) >= compute_roc_auc(recency_days) - 0.05


def test_churn_probabilities_ignore_future_data(spark):
    ledger_df = LEDGER.read(spark, get_sample_data_dir("sf0.001"))
    with_future, without_future = (
        dict(predict_churn(df, 1999).drop("churned").collect())
        for df in (ledger_df, ledger_df.where("transaction_date < '2000-01-01'"))
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_trailing_average_baseline(spark, scale):
    sql = """
        WITH sales AS (FROM txn_ledger JOIN customer_master USING (customer_id))
        SELECT
          segment,
          DATE '2001-07-01' + number::INTEGER AS day,
          coalesce(sum(amount) FILTER (transaction_date = day), 0)::DOUBLE,
          coalesce(sum(amount) FILTER (DATE '2001-07-01' - transaction_date BETWEEN 1 AND 364), 0)
            / 364
        FROM (SELECT *, unnest(range(31)) AS number FROM sales)
        GROUP BY segment, day HAVING min(transaction_date) < '2001-07-01'"""
    baseline = query_exact_rows(sql, get_sample_data_dir(scale))
    forecast = jobs.daily_revenue_forecast(spark, get_sample_data_dir(scale)).collect()
    assert_same_rows((row[:3] for row in forecast), (row[:3] for row in baseline))
    errors = [
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        for rows in (forecast, baseline)
    ]
    assert errors[0] < errors[1]


def test_forecast_trains_on_full_history(spark):
    ledger_df, customers_df = read_ledger_and_customers(
        spark, get_sample_data_dir("sf0.01")
    )
    period = date(2001, 7, 1), date(2001, 7, 31)
    is_early = F.col("transaction_date") < date(1995, 7, 1)
    negated_df = ledger_df.withColumn(
        "amount", F.col("amount") * F.when(is_early, -1).otherwise(1)
    )
    backdated_col = F.when(is_early, F.expr("DATE '0100-01-01'")).otherwise(
        F.col("transaction_date")
    )
    totals = [
        daily_revenue_forecast(df, customers_df, *period)
        .agg(F.sum("forecast_revenue"))
        .first()[0]
        for df in (
            ledger_df,
            negated_df,
            ledger_df.withColumn("transaction_date", backdated_col),
        )
    ]
    assert totals[1] != pytest.approx(totals[0], rel=1e-6)
    assert totals[2] == pytest.approx(totals[0], rel=0.2)


def test_forecast_ignores_future_data(spark):
    ledger_df, customers_df = read_ledger_and_customers(
        spark, get_sample_data_dir("sf0.001")
    )
    period = date(2001, 7, 1), date(2001, 7, 31)
    with_future, without_future = (
        {
            row[:2]: row[3]
            for row in daily_revenue_forecast(df, customers_df, *period).collect()
        }
        for df in (ledger_df, ledger_df.where(F.col("transaction_date") < period[0]))
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)
