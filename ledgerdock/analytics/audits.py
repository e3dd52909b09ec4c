"""Data quality and reconciliation checks for loaded transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.analytics.customers import lifetime_totals, purchases_with_amount
from ledgerdock.functions.measures import as_double, month_of, sum_or_zero
from ledgerdock.operators.ordered import OrderedGroups
from ledgerdock.operators.quantiles import percentile_contribution
from ledgerdock.operators.skew import join_lookup, reduce_by_key


def control_totals(ledger: DataFrame) -> DataFrame:
    """Summarize a load in one row: row count, distinct id counts and total amount."""
    return ledger.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("n_transaction_ids"),
        F.count_distinct("customer_id").alias("n_customer_ids"),
        sum_or_zero("amount").cast("double").alias("amount_total"),
    )


def find_duplicate_transactions(ledger: DataFrame) -> DataFrame:
    """Find potential duplicates: the same customer, date and amount under multiple ids.

    Returns those key columns with n_ids, first_id, last_id and amount_at_stake, the amount
    overstated if only one of the transactions is valid.
    """
    duplicate_keys = ["customer_id", "transaction_date", "amount"]
    return (
        ledger.dropna(subset=duplicate_keys)
        .groupBy(duplicate_keys)
        .agg(
            F.count_distinct("transaction_id").alias("n_ids"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
        )
        .where("n_ids > 1")
        .selectExpr("*", "double(amount * (n_ids - 1)) AS amount_at_stake")
    )


def correction_impact(ledger: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Preview the impact of merging corrections on each affected month, without applying them.

    `latest_changes` holds the latest change per transaction. Returns month, rows_removed,
    rows_added and revenue_change.
    """
    changed_ids = latest_changes.select("transaction_id")
    removed = join_lookup(ledger, changed_ids, ["transaction_id"], "left_semi")
    deltas = removed.selectExpr(
        "transaction_date", "-amount AS amount", "false AS is_added"
    ).union(
        latest_changes.where("NOT is_deleted").selectExpr(
            "transaction_date", "amount", "true"
        )
    )
    return deltas.groupBy(month_of("transaction_date").alias("month")).agg(
        F.expr("count_if(NOT is_added) AS rows_removed"),
        F.expr("count_if(is_added) AS rows_added"),
        sum_or_zero("amount").cast("double").alias("revenue_change"),
    )


def transaction_id_gaps(ledger: DataFrame) -> DataFrame:
    """Find gaps between the lowest and highest transaction id, which may indicate lost rows.

    Returns first_missing, last_missing and n_missing, which is null if it overflows BIGINT.
    """
    # Each block holds at most 65,536 distinct ids, and only the blocks need a global ordering.
    blocks = (
        ledger.where("transaction_id IS NOT NULL")
        .groupBy(F.shiftright("transaction_id", 16).alias("block"))
        .agg(F.sort_array(F.collect_set("transaction_id")).alias("ids"))
        .selectExpr(
            "block",
            "filter(ids, (id, index) -> index = 0 OR id - 1 != get(ids, index - 1)) AS starts",
            "filter(ids, (id, index) -> NOT id <=> get(ids, index + 1) - 1) AS ends",
        )
    )
    return (
        OrderedGroups.single(blocks, ["block"])
        .with_following("next_block", F.expr("starts[0]"))
        .rows()
        .selectExpr("*", "posexplode(ends) AS (index, before)")
        .selectExpr("before", "coalesce(get(starts, index + 1), next_block) AS after")
        .where("after - 1 > before")
        .selectExpr(
            "before + 1 AS first_missing",
            "after - 1 AS last_missing",
            "try_subtract(after - 1, before) AS n_missing",
        )
    )


def orphan_transactions(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Return totals for each customer_id with no match in `customers`, including null."""
    totals = lifetime_totals(ledger).withColumn("revenue", as_double("revenue"))
    return totals.join(customers, "customer_id", "left_anti")


def reconcile_with_ledger(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Reconcile typed staging rows with the ledger and aggregate transaction ids by outcome.

    The outcome is only_staging, only_ledger, equal or different. An id is equal when both sides
    have the same distinct combinations of customer, date and amount for it.
    """
    compare_cols = ["transaction_id", "customer_id", "transaction_date", "amount"]
    combined = staged.selectExpr(*compare_cols, "true AS is_staged").unionByName(
        ledger.selectExpr(*compare_cols, "false AS is_staged")
    )

    def compare(df: DataFrame) -> DataFrame:
        version_counts = df.groupBy(*compare_cols).agg(
            F.expr("count_if(is_staged) AS staged"),
            F.expr("count_if(NOT is_staged) AS loaded"),
        )
        return version_counts.groupBy("transaction_id").agg(
            F.expr("sum(staged) AS staged_rows"),
            F.expr("sum(loaded) AS ledger_rows"),
            F.expr("sum(staged * amount) AS staged_amount"),
            F.expr("sum(loaded * amount) AS ledger_amount"),
            F.expr("bool_and(staged > 0 AND loaded > 0) AS agrees"),
        )

    by_id = reduce_by_key(
        combined.where("transaction_id IS NOT NULL"), ["transaction_id"], compare
    )
    outcome = (
        F.when(F.col("ledger_rows") == 0, "only_staging")
        .when(F.col("staged_rows") == 0, "only_ledger")
        .when(F.col("agrees"), "equal")
        .otherwise("different")
    )
    return by_id.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("n_ids"),
        F.sum("staged_rows").alias("staged_rows"),
        F.sum("ledger_rows").alias("ledger_rows"),
        sum_or_zero("staged_amount").cast("double").alias("staged_amount"),
        sum_or_zero("ledger_amount").cast("double").alias("ledger_amount"),
    )


def late_entry_report(ledger: DataFrame) -> DataFrame:
    """Summarize rows recorded late, early or after month-end close, by transaction month."""
    recorded_date = F.col("recorded_at").cast("date")
    delay_days = F.datediff(recorded_date, "transaction_date")
    is_after_close = recorded_date > F.last_day("transaction_date")
    revenue_after_close = sum_or_zero(F.when(is_after_close, F.col("amount")))
    return (
        ledger.where("transaction_date IS NOT NULL")
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.count_if(delay_days > 0).alias("n_late"),
            F.count_if(delay_days < 0).alias("n_early"),
            F.max(delay_days).alias("max_delay_days"),
            F.count_if(is_after_close).alias("n_after_close"),
            revenue_after_close.cast("double").alias("revenue_after_close"),
        )
    )


def amount_outliers(
    ledger: DataFrame, min_rows: int = 10, factor: int = 10
) -> DataFrame:
    """Find amounts more than `factor` median absolute deviations (MAD) from the customer's median.

    The median and MAD are both exact. Customers with fewer than `min_rows` amounts or a MAD
    of 0 are excluded.
    """

    def with_median(groups: OrderedGroups, output_col: str) -> OrderedGroups:
        (value_col,) = groups.order
        contribution = F.expr(
            percentile_contribution(value_col, 50, "number - 1", "number - 1")
        )
        return groups.with_running_sums(number=F.lit(1)).with_totals(
            **{output_col: contribution}
        )

    purchases = purchases_with_amount(ledger).select(
        "transaction_id", "customer_id", "amount"
    )
    by_amount = (
        OrderedGroups.of(purchases, ["customer_id"], ["amount"])
        .with_totals(n=F.lit(1))
        .where(F.col("n") >= min_rows)
    )
    by_deviation = (
        with_median(by_amount, "median_amount")
        .with_column("deviation", F.abs(F.col("amount") - F.col("median_amount")))
        .reordered(["deviation"])
    )
    mad = F.col("median_deviation")
    return (
        with_median(by_deviation, "median_deviation")
        .rows()
        .where((mad > 0) & (F.col("deviation") > mad * factor))
        .select(
            *purchases.columns,
            as_double("median_amount"),
            as_double("median_deviation"),
        )
    )
