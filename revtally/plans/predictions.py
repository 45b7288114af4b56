"""Jobs that train and apply machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtally.functions.periods import first_of_month, first_of_quarter
from revtally.models import bookings_forecast, deal_wins, sponsor_churn, work_styles
from revtally.policy import DEFAULT_REPORT_DATE
from revtally.sources.tables import read_table, read_tables


def deal_win_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Predict the win probability of open and recent deals, for prioritization.

    The model is trained on deals closed before last quarter, leaving later deals as a holdout set.
    """
    bookings = read_table(spark, data_dir, "revenue_bookings")
    return deal_wins.predict_win_probability(
        bookings, trained_before=first_of_quarter(as_of, -1)
    )


def rep_bookings_forecast(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Forecast each rep's bookings for the last full month from prior months, alongside actuals.

    This is a baseline for the manual forecasts. To forecast next month, set `as_of` to a date in
    the month after next.
    """
    bookings = read_table(spark, data_dir, "revenue_bookings")
    return bookings_forecast.forecast_next_month(bookings, first_of_month(as_of, -1))


def sponsor_churn_scores(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Predict churn risk for each of last year's sponsors, alongside the actual outcome.

    Features come only from contracts and contacts. The scores prioritize outreach before renewals.
    """
    sponsorships, activity_log = read_tables(
        spark, data_dir, "sponsorship_export", "activity_log"
    )
    return sponsor_churn.predict_churn(sponsorships, activity_log, as_of.year - 1)


def rep_work_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reps into four work-style segments by their weekly activity metrics, for coaching."""
    return work_styles.segment_reps(read_table(spark, data_dir, "rep_activity"))
