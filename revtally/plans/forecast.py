"""Jobs for the manual sales forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.arithmetic import MONEY_TOTAL_TYPE, coalesce_zero
from revtally.operators.cleansing import split
from revtally.operators.sorting import sort_with_salt
from revtally.reports import forecast, formulas
from revtally.sources.tables import read_table
from revtally.storage.outputs import JobOutputs


def forecast_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual bookings with both forecasts and assign an accuracy band.

    Rows are sorted by month and then absolute CY variance percentage, both descending. A CY
    variance of more than 15% calls for a review of how the forecast was made.
    """
    variances = forecast.compute_forecast_variances(
        read_table(spark, data_dir, "forecasting_data")
    )
    return sort_with_salt(
        variances, F.desc("forecast_month"), F.abs("cy_variance_pct").desc()
    )


def forecast_variance_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast variances as percentages only, sorted by latest month and then rep name."""
    variances = forecast.compute_forecast_variances(
        read_table(spark, data_dir, "forecasting_data")
    )
    detail_cols = (
        "manager_name",
        "cy_variance_abs",
        "fb_variance_abs",
        "forecast_accuracy",
    )
    return sort_with_salt(
        variances.drop(*detail_cols), F.desc("forecast_month"), "rep_name"
    )


def forecast_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add attainment and variance to each forecast row, as fractions of the CY forecast."""
    return formulas.with_forecast_ratios(
        read_table(spark, data_dir, "forecasting_data")
    )


def actuals_month_over_month(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return finance's actuals by rep and month, with month-over-month change and YTD total.

    Finance has one figure per rep and month, so duplicates resolve to the maximum, as in the
    three-way tie-out. Rows with a null rep or month are excluded and logged as exceptions.
    """
    forecasts = read_table(spark, data_dir, "forecasting_data")
    valid_rows, null_key_rows = split(
        forecasts, F.isnotnull("rep_id") & F.isnotnull("forecast_month")
    )
    JobOutputs(spark, out_dir).log_exceptions(
        "actuals_without_rep_or_month", null_key_rows
    )
    monthly_actuals = valid_rows.groupBy(
        "rep_id", F.last_day("forecast_month").alias("forecast_month")
    ).agg(
        coalesce_zero(F.max("actual_bookings")).cast(MONEY_TOTAL_TYPE).alias("amount")
    )
    return formulas.with_monthly_change_and_ytd(monthly_actuals, "forecast_month")


def rollup_manager_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leadership rollup of CY forecast, actuals and mean attainment by manager and month."""
    forecasts = read_table(spark, data_dir, "forecasting_data")
    return forecast.with_variance_and_attainment(
        forecast.aggregate_monthly_forecasts(forecasts, "manager_name")
    ).select(
        "manager_name",
        "forecast_month",
        "cy_forecast",
        "actual_bookings",
        "avg_attainment",
    )


def forecast_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-manager bias factor that scales each forecast to actual bookings.

    A factor below 1 indicates optimistic forecasts. Multiply a forecast by it to correct the bias.
    """
    return forecast.fit_forecast_bias(read_table(spark, data_dir, "forecasting_data"))
