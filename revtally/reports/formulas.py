"""Derived columns. Ratios here are fractions, unlike the percentages in the KPI reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions.arithmetic import MONEY_TOTAL_TYPE, money_difference, ratio


def with_forecast_ratios(forecasts: DataFrame) -> DataFrame:
    """Add the attainment and variance of `actual_bookings` against `cy_forecast`."""
    variance = money_difference("actual_bookings", "cy_forecast")
    return forecasts.withColumns(
        {
            "attainment_ratio": ratio("actual_bookings", "cy_forecast"),
            "cy_variance": variance,
            "cy_variance_ratio": ratio(variance, "cy_forecast"),
        }
    )


def with_close_ratio(activity: DataFrame) -> DataFrame:
    """Add the ratio of deals closed to calls made."""
    return activity.withColumn(
        "call_to_close_ratio", ratio("deals_closed", "calls_made")
    )


def with_deal_age(deals: DataFrame) -> DataFrame:
    """Add the number of days from `create_date` to `close_date`."""
    return deals.withColumn("deal_age_days", F.datediff("close_date", "create_date"))


def with_monthly_change_and_ytd(
    monthly_totals: DataFrame, month_column: str
) -> DataFrame:
    """Add each rep's month-over-month change and year-to-date running total of `amount`.

    `monthly_totals` has one row per rep and month, so window partitions are bounded by the number
    of months.
    """
    amount = F.col("amount")
    rep_window = Window.partitionBy("rep_id").orderBy(month_column)
    ytd_window = Window.partitionBy("rep_id", F.year(month_column)).orderBy(
        month_column
    )
    return monthly_totals.withColumn(
        "mom_revenue_change", money_difference(amount, F.lag(amount).over(rep_window))
    ).withColumn(
        "running_ytd_bookings", F.sum(amount).over(ytd_window).cast(MONEY_TOTAL_TYPE)
    )
