"""Tests for reports with parameters the jobs do not use, on a small, hand-checkable ledger."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from ledgerdock.analytics import audits, customers, rankings, revenue
from tests.support import as_multiset, create_df


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        (1, 1, date(2000, 1, 1), 10, "A"),
        (2, 1, date(2000, 1, 7), 12, "A"),
        (3, 1, date(2000, 1, 8), 28, "B"),
        (4, 2, date(2000, 1, 8), 30, "A"),
        (9, 3, date(2000, 1, 2), 20, None),
    ]
    return create_df(
        spark,
        "transaction_id bigint, customer_id bigint, transaction_date date, amount decimal(18,2), "
        "status string",
        rows,
    )


@pytest.fixture(scope="module")
def register(spark):
    rows = [(customer_id, 7, "RETAIL") for customer_id in (1, 2, 3)]
    return create_df(
        spark, "customer_id bigint, nation_id bigint, segment string", rows
    )


def test_seven_day_rolling_window_includes_six_preceding_days(ledger):
    spend_df = customers.customer_running_spend(ledger, days=7).where("customer_id = 1")
    assert as_multiset(spend_df.select("spend_7d", "spend_to_date")) == as_multiset(
        [(10, 10), (22, 22), (40, 50)]
    )


def test_abc_class_ends_when_cumulative_share_reaches_threshold(ledger):
    classes_df = rankings.abc_revenue_classes(ledger, a_percent=50, b_percent=80)
    assert as_multiset(classes_df) == as_multiset(
        [(1, 1, 50, 0.5, "A"), (2, 2, 30, 0.8, "B"), (3, 3, 20, 1, "C")]
    )


def test_tied_values_get_equal_rfm_scores(ledger):
    assert as_multiset(rankings.rfm_scores(ledger, bands=3)) == as_multiset(
        [(1, 0, 3, 50, 2, 3, 3), (2, 0, 1, 30, 2, 1, 2), (3, 6, 1, 20, 1, 1, 1)]
    )


@pytest.mark.parametrize(
    ("factor", "expected"), [(7, [(3, 1, Decimal(28), 12, 2)]), (8, [])]
)
def test_outlier_threshold_is_exclusive(ledger, factor, expected):
    assert (
        audits.amount_outliers(ledger, min_rows=3, factor=factor).collect() == expected
    )


def test_percentiles_are_interpolated(ledger, register):
    percentiles_df = revenue.amount_percentiles(ledger, register, percents=[10, 60])
    assert percentiles_df.collect() == [("RETAIL", 5, 10, 10.8, 23.2, 30)]


def test_unlisted_statuses_count_as_other(spark, ledger, register):
    nations_df = create_df(
        spark, "nation_id bigint, region_name string", [(7, "east"), (8, "east")]
    )
    pivot_df = revenue.nation_status_pivot(ledger, register, nations_df, statuses=["A"])
    assert pivot_df.columns[2:] == ["revenue_a", "revenue_other", "region_rank"]
    assert as_multiset(pivot_df) == as_multiset(
        [(7, "east", 52, 48, 1), (8, "east", 0, 0, 2)]
    )


def test_finds_gaps_between_transaction_ids(ledger):
    assert audits.transaction_id_gaps(ledger).collect() == [(5, 8, 4)]
