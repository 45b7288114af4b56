"""Reports comparing the two manual forecasts, CY and FB, with actual bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    growth_percent,
    money_difference,
    money_sum,
    ratio,
)
from revtally.reports.formulas import with_forecast_ratios

FORECAST_TYPES = ("cy", "fb")
AMOUNT_COLUMNS = ("cy_forecast", "fb_forecast", "actual_bookings")


def compute_forecast_variances(forecasts: DataFrame) -> DataFrame:
    """Compute each row's variance from both forecasts and an accuracy band for the CY forecast.

    The band divides the absolute error by the signed forecast, so a negative forecast counts as
    accurate and a zero or null one as inaccurate.
    """
    variance_columns = {}
    for prefix in FORECAST_TYPES:
        variance_columns[f"{prefix}_variance_abs"] = F.col("actual_bookings") - F.col(
            f"{prefix}_forecast"
        )
        variance_columns[f"{prefix}_variance_pct"] = growth_percent(
            "actual_bookings", f"{prefix}_forecast"
        )
    accuracy_band = policy.FORECAST_ACCURACY_BANDS.of_percent(
        F.abs("cy_variance_abs"), "cy_forecast"
    )
    return (
        forecasts.select(
            "rep_id", "rep_name", "manager_name", "forecast_month", *AMOUNT_COLUMNS
        )
        .withColumns(variance_columns)
        .withColumn("forecast_accuracy", accuracy_band)
    )


def aggregate_monthly_forecasts(forecasts: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate forecasts and actuals by `group_columns` and month into additive measures."""
    return (
        with_forecast_ratios(forecasts)
        .groupBy(*group_columns, "forecast_month")
        .agg(
            *[money_sum(name).alias(name) for name in AMOUNT_COLUMNS],
            F.sum("attainment_ratio").alias("attainment_sum"),
            F.count("attainment_ratio").alias("attainments"),
            F.count("*").alias("records"),
        )
    )


def roll_up_to_managers(rep_totals: DataFrame) -> DataFrame:
    """Roll up monthly rep totals to the manager level."""
    return rep_totals.groupBy("manager_name", "forecast_month").agg(
        *[money_sum(name).alias(name) for name in AMOUNT_COLUMNS],
        F.sum("attainment_sum").alias("attainment_sum"),
        F.sum("attainments").alias("attainments"),
        F.count("*").alias("records"),
    )


def with_variance_and_attainment(monthly_totals: DataFrame) -> DataFrame:
    """Add variances and the mean record-level attainment to monthly rep or manager totals."""
    return with_forecast_ratios(monthly_totals).withColumns(
        {
            "fb_variance": money_difference("actual_bookings", "fb_forecast"),
            "avg_attainment": ratio("attainment_sum", "attainments"),
        }
    )


def build_forecast_report(
    rep_totals: DataFrame, manager_totals: DataFrame
) -> DataFrame:
    """Union monthly rep and manager totals into one report, distinguished by `level`."""
    combined = rep_totals.withColumn("level", F.lit("rep")).unionByName(
        manager_totals.withColumn("level", F.lit("manager")), allowMissingColumns=True
    )
    return with_variance_and_attainment(combined).select(
        "level",
        "manager_name",
        "rep_id",
        "forecast_month",
        *AMOUNT_COLUMNS,
        "cy_variance",
        "fb_variance",
        "cy_variance_ratio",
        "avg_attainment",
    )


def fit_forecast_bias(forecasts: DataFrame) -> DataFrame:
    """Regress actuals on forecasts through the origin for each manager and forecast type.

    A least-squares `slope` below 1 indicates over-forecasting. `rmse` is the error before bias
    correction. `explained` is the uncentered R-squared: the share of the actuals' sum of squares
    that the fit accounts for.
    """
    observations = forecasts.withColumnsRenamed(
        {f"{prefix}_forecast": prefix for prefix in FORECAST_TYPES}
    ).unpivot(
        ["manager_name", "actual_bookings"], list(FORECAST_TYPES), "kind", "forecast"
    )
    x = F.col("forecast").cast("double")
    y = F.col("actual_bookings").cast("double")
    error = (F.col("actual_bookings") - F.col("forecast")).cast("double")
    sum_xx = F.sum(x * x)
    sum_xy = F.sum(x * y)
    sum_yy = F.sum(y * y)
    r_squared = F.try_divide(sum_xy * sum_xy, sum_xx * sum_yy)
    return (
        observations.filter((x > 0) & y.isNotNull())
        .groupBy("manager_name", "kind")
        .agg(
            F.count("*").alias("points"),
            (sum_xy / sum_xx).alias("slope"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.when(r_squared > 1, 1.0).otherwise(r_squared).alias("explained"),
        )
    )
