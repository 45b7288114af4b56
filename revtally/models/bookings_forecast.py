"""Statistical forecast of each rep's monthly bookings, as a benchmark for manual forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions.arithmetic import money_sum_or_zero
from revtally.functions.periods import first_of_month, in_date_range
from revtally.reports.quota import aggregate_monthly_wins


def forecast_next_month(
    bookings: DataFrame, month: date, history_months: int = 12, active_months: int = 6
) -> DataFrame:
    """Forecast bookings in `month` for each rep with a win in the preceding `active_months`.

    `forecast` is the median of the rep's monthly totals since their first win in the last
    `history_months`, counting months without wins as zero. The median minimizes absolute error and
    is robust to outliers such as a single huge or mistyped deal. `naive` (the previous month's
    total) and `actual` are included for comparison.
    """
    month = first_of_month(month)
    date_filter = in_date_range(
        "booking_date", first_of_month(month, -history_months), first_of_month(month, 1)
    )
    months_ago = F.col("age")
    won_value = F.col("won_value")
    past_months_ago = F.when(months_ago > 0, months_ago)
    past_total = F.when(months_ago > 0, F.greatest(won_value, F.lit(0)).cast("double"))
    rep_history = (
        aggregate_monthly_wins(bookings.filter(date_filter))
        .withColumn("age", F.months_between(F.lit(month), "month_start").cast("int"))
        .groupBy("rep_id")
        .agg(
            money_sum_or_zero(F.when(months_ago == 1, won_value)).alias("naive"),
            money_sum_or_zero(F.when(months_ago == 0, won_value)).alias("actual"),
            F.min(past_months_ago).alias("newest"),
            F.max(past_months_ago).alias("months"),
            # The list is bounded: at most one total per month of history.
            F.collect_list(past_total).alias("won"),
        )
        .filter(F.col("newest") <= active_months)
    )
    num_months = F.col("months")
    sorted_totals = F.sort_array(
        F.concat(F.array_repeat(F.lit(0.0), num_months - F.size("won")), "won")
    )
    median = (
        sorted_totals[F.shiftright(num_months - 1, 1)]
        + sorted_totals[F.shiftright(num_months, 1)]
    ) / 2
    return rep_history.select("rep_id", "naive", "actual", median.alias("forecast"))
