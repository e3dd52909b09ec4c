"""Daily revenue forecasting by customer segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerdock.functions.measures import as_double, ratio, sum_or_zero
from ledgerdock.operators.skew import join_lookup
from ledgerdock.storage import materialize

# Use whole weeks so that all weekdays are weighted equally in the level (trailing mean).
_LEVEL_DAYS = 364


def daily_revenue_forecast(
    ledger: DataFrame,
    customers: DataFrame,
    start_date: date,
    end_date: date,
    max_ratio: float = 4.0,
) -> DataFrame:
    """Return actual and forecast revenue per segment and day, trained on data before `start_date`.

    The forecast is the segment's level (its trailing one-year mean) multiplied by weekday and
    month seasonal factors, both pooled across segments. Because revenue is skewed, a final
    per-segment factor adjusts the forecast from the daily mean to the daily median to reduce
    absolute error. Segments with no prior transactions are excluded.

    The factors are fitted on the full history, with daily revenue clipped to between 0 and
    `max_ratio` times its level so that a single outlier cannot distort them.
    """
    daily = materialize(
        _compute_daily_levels(ledger, customers, start_date, end_date), "daily_revenue"
    )
    is_past = F.col("day") < start_date
    history = daily.where(is_past & (F.col("level") > 0))
    clipped = F.expr(f"greatest(0, least(revenue, level * {max_ratio}))")

    # The factor tables have at most 7 and 12 rows, so they are safe to broadcast.
    expected = daily.withColumn("expected", F.col("level"))
    for season_col in ("weekday", "month"):
        factors = history.groupBy(season_col).agg(
            (F.sum(clipped) / F.sum("level")).alias("factor")
        )
        expected = (
            expected.join(F.broadcast(factors), season_col, "left")
            .withColumn("expected", F.expr("expected * coalesce(factor, 1)"))
            .drop("factor")
        )

    error_ratio = F.when(
        is_past & (F.col("expected") > 0), F.col("revenue") / F.col("expected")
    )
    median_factor = F.coalesce(
        F.median(error_ratio).over(Window.partitionBy("segment")), F.lit(1.0)
    )
    return (
        expected.withColumn("forecast_revenue", F.col("expected") * median_factor)
        .where(~is_past)
        .select("segment", "day", "revenue", "forecast_revenue")
        .withColumnsRenamed({"day": "forecast_date", "revenue": "actual_revenue"})
    )


def _compute_daily_levels(
    ledger: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each segment's daily level from prior days, forward-filled after `start_date`."""
    sales = ledger.where(F.col("transaction_date") <= end_date).select(
        "customer_id", F.col("transaction_date").alias("day"), "amount"
    )
    daily = (
        join_lookup(sales, customers.select("customer_id", "segment"), ["customer_id"])
        .groupBy("segment", "day")
        .agg(sum_or_zero("amount").alias("revenue"))
    )
    # From here on, the grain is one row per segment and day.
    day_window = Window.partitionBy("segment").orderBy(F.unix_date("day"))
    trailing_revenue = F.zeroifnull(
        F.sum("revenue").over(day_window.rangeBetween(-_LEVEL_DAYS, -1))
    )
    lookback_days = F.least(F.datediff("day", "first_sale"), F.lit(_LEVEL_DAYS))
    known_level = F.when(F.col("day") <= start_date, F.col("level"))
    return (
        _fill_missing_days(daily, start_date, end_date)
        .withColumn("level", ratio(trailing_revenue, lookback_days))
        .withColumn(
            "level", F.last(known_level, ignorenulls=True).over(_segment_day_window())
        )
        .select("segment", "day", as_double("revenue"), "level")
        .withColumns({"weekday": F.weekday("day"), "month": F.month("day")})
    )


def _fill_missing_days(daily: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Zero-fill missing days that are in the forecast period or within a year after a sale.

    All other missing days have a level of 0 and do not affect the fit. Skipping them means that
    one very old date adds at most a year of rows.
    """
    day, gap_end = F.col("day"), F.col("until")
    year_after = F.sequence(day, F.least(gap_end, day + _LEVEL_DAYS))
    forecast_days = F.when(
        gap_end >= start_date, F.sequence(F.greatest(day, F.lit(start_date)), gap_end)
    )
    return (
        daily.withColumn("first_sale", F.min("day").over(_segment_day_window()))
        .withColumn(
            "until",
            F.coalesce(F.lead("day").over(_segment_day_window()) - 1, F.lit(end_date)),
        )
        .where(F.col("first_sale") < start_date)
        .withColumn(
            "covered",
            F.explode(F.array_union(year_after, F.ifnull(forecast_days, year_after))),
        )
        .selectExpr(
            "segment",
            "first_sale",
            "covered AS day",
            "if(covered = day, revenue, 0) AS revenue",
        )
    )


def _segment_day_window() -> WindowSpec:
    return Window.partitionBy("segment").orderBy("day")
