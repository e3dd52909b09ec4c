"""Customer-level reports: summaries, year-over-year activity and spend over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerdock.functions.measures import in_years, month_of, ratio, sum_or_zero
from ledgerdock.operators.skew import join_lookup
from ledgerdock.tables.merge import get_latest_per_key


def purchases_with_date(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with a non-null date and customer_id, registered or not."""
    return ledger.where("customer_id IS NOT NULL AND transaction_date IS NOT NULL")


def purchases_with_amount(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with a non-null amount and customer_id, registered or not."""
    return ledger.where("customer_id IS NOT NULL AND amount IS NOT NULL")


def lifetime_totals(ledger: DataFrame) -> DataFrame:
    """Aggregate count, exact revenue, and first and last date per customer_id, including null."""
    return ledger.groupBy("customer_id").agg(
        F.count("*").alias("n_transactions"),
        F.sum("amount").alias("revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def customer_versions(
    customers: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    """Build the version history of `columns`, with one row per customer_id and valid_from.

    The row in `customers` is the initial version and has a null valid_from. Updates with the
    same timestamp are deduplicated by keeping the highest update_id.
    """
    changes = updates.selectExpr(
        "customer_id", "changed_at AS valid_from", "update_id", *columns
    )
    deduped = get_latest_per_key(
        changes, ["customer_id", "valid_from"], ["update_id"]
    ).drop("update_id")
    return deduped.unionByName(
        customers.select("customer_id", *columns), allowMissingColumns=True
    )


def customer_summary(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Return count, revenue, and first and last date per customer, even with no transactions."""
    return customers.join(lifetime_totals(ledger), "customer_id", "left").select(
        "customer_id",
        "customer_name",
        F.zeroifnull("n_transactions").alias("n_transactions"),
        F.zeroifnull("revenue").cast("double").alias("revenue"),
        "first_date",
        "last_date",
    )


def inactive_customers(ledger: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Return registered customers with no transactions dated in `year`."""
    active = (
        ledger.where(in_years("transaction_date", year, year))
        .select("customer_id")
        .distinct()
    )
    inactive = customers.join(active, "customer_id", "left_anti")
    return inactive.select("customer_id", "customer_name", "segment")


def customers_active_every_year(
    ledger: DataFrame, customers: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return registered customers with a transaction in every year of the inclusive range."""
    active_every_year = (
        ledger.where(in_years("transaction_date", first_year, last_year))
        .groupBy("customer_id")
        .agg(F.count_distinct(F.year("transaction_date")).alias("years"))
        .where(F.col("years") == last_year - first_year + 1)
    )
    registered = customers.join(active_every_year, "customer_id", "left_semi")
    return registered.select("customer_id", "customer_name", "segment")


def customer_retention_status(ledger: DataFrame, year: int) -> DataFrame:
    """Label each customer as `kept`, `lost` or `gained` in `year`, relative to the prior year."""
    txn_year = F.year("transaction_date")
    retention_status = (
        F.when(F.max(txn_year) < year, "lost")
        .when(F.min(txn_year) == year, "gained")
        .otherwise("kept")
    )
    return (
        purchases_with_date(ledger)
        .where(in_years("transaction_date", year - 1, year))
        .groupBy("customer_id")
        .agg(retention_status.alias("movement"))
    )


def largest_transactions(ledger: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each customer's largest transactions; break ties by lowest id, then earliest date."""
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("amount"), "transaction_id", F.asc_nulls_last("transaction_date")
    )
    # Spark pushes the row_number limit down to each partition before the shuffle.
    return (
        purchases_with_amount(ledger)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select(
            "customer_id", "position", "transaction_id", "transaction_date", "amount"
        )
    )


def transactions_above_customer_average(ledger: DataFrame) -> DataFrame:
    """Return transactions whose amount exceeds the customer's mean."""
    purchases = purchases_with_amount(ledger).select(
        "transaction_id", "customer_id", "amount"
    )
    totals = purchases.groupBy("customer_id").agg(
        F.sum("amount").alias("total"), F.count("*").alias("n")
    )
    mean = ratio(F.col("total"), F.col("n")).alias("customer_mean")
    # Multiplying instead of dividing keeps the comparison exact.
    return (
        join_lookup(purchases, totals.select("*", mean), ["customer_id"])
        .where("amount * n > total")
        .select("transaction_id", "customer_id", "amount", "customer_mean")
    )


def first_last_transactions(ledger: DataFrame) -> DataFrame:
    """Return each customer's first and last transaction (by date, id, amount) and longest gap."""
    purchase = F.struct("transaction_date", "transaction_id", "amount")
    # The collected set is bounded: at most one entry per calendar day for each customer.
    active_days = F.sort_array(F.collect_set("transaction_date"))
    gaps_sql = "transform(days, (day, index) -> datediff(day, get(days, index - 1)))"
    return (
        purchases_with_date(ledger)
        .groupBy("customer_id")
        .agg(
            F.min(purchase).alias("first"),
            F.max(purchase).alias("last"),
            active_days.alias("days"),
        )
        .selectExpr(
            "customer_id",
            "first.transaction_id AS first_transaction_id",
            "first.transaction_date AS first_date",
            "first.amount AS first_amount",
            "last.transaction_id AS last_transaction_id",
            "last.transaction_date AS last_date",
            "last.amount AS last_amount",
            f"array_max({gaps_sql}) AS longest_gap_days",
        )
    )


def customer_running_spend(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Compute each customer's daily spend, rolling spend over `days` days and cumulative spend."""
    # Pre-aggregate by day so that window partition size is bounded by the number of calendar days.
    daily = (
        purchases_with_date(ledger)
        .groupBy("customer_id", "transaction_date")
        .agg(sum_or_zero("amount").alias("spend"))
        .withColumn("day", F.unix_date("transaction_date"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    rolling_window = customer_window.rangeBetween(1 - days, Window.currentRow)
    return daily.select(
        "customer_id",
        "transaction_date",
        F.col("spend").cast("double").alias("day_spend"),
        F.sum("spend").over(rolling_window).cast("double").alias(f"spend_{days}d"),
        F.sum("spend").over(customer_window).cast("double").alias("spend_to_date"),
    )


def cohort_retention(ledger: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    # The collected set is bounded: at most one entry per calendar month for each customer.
    active_months = (
        purchases_with_date(ledger)
        .groupBy("customer_id")
        .agg(F.collect_set(month_of("transaction_date")).alias("months"))
    )
    cohort_age = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        active_months.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active"))
        .select("cohort_month", cohort_age, "n_active")
        # Every customer is active in their first month, so the maximum count is the cohort size.
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_month"))
        )
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )
