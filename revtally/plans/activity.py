"""Jobs for weekly rep activity metrics and the activity log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from revtally.functions.periods import first_of_month
from revtally.operators.cleansing import cleanse
from revtally.policy import DEFAULT_REPORT_DATE
from revtally.reports import activity, contacts, formulas, quota, recurring
from revtally.sources.tables import read_table, read_tables
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import PartitionedTable

FIRST_RANKING_DATE = date(2023, 1, 30)


def kpi_weekly_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    weeks: int = 4,
) -> DataFrame:
    """Compute weekly totals, conversion rates and performance band per rep for the last `weeks`.

    The band is based on the call-to-close rate and identifies reps who need support.
    """
    return activity.compute_weekly_kpis(
        read_table(spark, data_dir, "rep_activity"), as_of, weeks
    )


def kpi_weekly_short(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    weeks: int = 4,
) -> DataFrame:
    """Return a summary of the weekly KPIs: the four activity totals and the close rate."""
    metric_cols = ("total_calls", "total_meetings", "total_proposals", "total_closed")
    return kpi_weekly_rollup(spark, data_dir, as_of=as_of, weeks=weeks).select(
        *activity.REP_COLUMNS, *metric_cols, "call_to_close_pct", "week_start_date"
    )


def kpi_team_rank(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    weeks: int = 4,
) -> DataFrame:
    """Rank reps by booking value over the last `weeks`, within their team and the organisation.

    Ties share a rank. The share of team bookings shows how much a team depends on one rep.
    """
    return activity.rank_reps_by_bookings(
        read_table(spark, data_dir, "rep_activity"), as_of, weeks
    )


def kpi_wow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's calls, closed deals and booking value with their previous reported week.

    A week with under 70% of the previous week's calls is flagged, since calls are a leading
    indicator of bookings.
    """
    return activity.compute_week_over_week(read_table(spark, data_dir, "rep_activity"))


def declining_activity(
    spark: SparkSession, data_dir: str, *, weeks: int = 3
) -> DataFrame:
    """Find reps whose call volume fell over several consecutive reported weeks.

    This detects gradual declines in which no single week drops enough to be flagged.
    """
    return activity.find_declining_reps(
        read_table(spark, data_dir, "rep_activity"), weeks
    )


def kpi_rank_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    first_run: date = FIRST_RANKING_DATE,
    periods: list[date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the stored four-week ranking for every past Monday, or only those in `periods`.

    Each ranking uses only the preceding weeks and includes each rep's rank change since the
    previous run. Pass `periods` after late or corrected activity data; other partitions are
    left unchanged.
    """
    mondays = [
        first_run + timedelta(weeks=n) for n in range((as_of - first_run).days // 7 + 1)
    ]
    run_dates = periods or mondays
    if first_run.weekday() or not run_dates or not set(run_dates) <= set(mondays):
        raise ValueError(
            f"rankings exist only for the Mondays from {first_run} to {as_of}"
        )
    # Also rank the run before the earliest backfilled one, as the baseline for rank changes.
    start_date = max(first_run, min(run_dates) - timedelta(weeks=1))
    rep_activity = read_table(spark, data_dir, "rep_activity")
    rankings = activity.compute_ranking_history(
        rep_activity, start_date, max(run_dates)
    )
    table_path = JobOutputs(spark, out_dir).tables / "rankings"
    table = PartitionedTable(table_path, rankings.schema, "run_date")
    table.replace(rankings, run_dates)
    return table.read()


def rollup_rep_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leadership rollup by rep and week, trimming names and filling null metrics with 0."""
    cleansed = cleanse(read_table(spark, data_dir, "rep_activity"))
    return activity.aggregate_weekly_activity(cleansed).drop(
        "total_proposals", "records"
    )


def activity_close_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the weekly activity records and add the ratio of closed deals to calls."""
    return formulas.with_close_ratio(
        cleanse(read_table(spark, data_dir, "rep_activity"))
    )


def weekly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly activity dashboard from the typed tables instead of the raw CSV files."""
    rep_activity, quotas = read_tables(
        spark, data_dir, "rep_activity", "commission_quota"
    )
    weekly_totals = activity.aggregate_weekly_activity(rep_activity)
    return recurring.activity_dashboard(weekly_totals, quota.get_monthly_quotas(quotas))


def tracking_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contacts by week and type, and flag types that went largely unrecorded.

    A count under 70% of the trailing four-week baseline indicates a broken feed, which would
    otherwise appear as a false drop in the KPIs.
    """
    return contacts.detect_tracking_failures(
        read_table(spark, data_dir, "activity_log")
    )


def missing_activity_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a rep reported no activity, with the number of logged contacts in each.

    A gap with logged contacts is a missing report; one without is more likely an absence.
    """
    return contacts.find_reporting_gaps(
        *read_tables(spark, data_dir, "rep_activity", "activity_log")
    )


def underreported_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks whose reported activity counts are lower than the counts in the activity log.

    Not every contact is logged, so the log is a lower bound. Weeks that fall below it understate
    the rep's KPIs.
    """
    return contacts.find_underreported_weeks(
        *read_tables(spark, data_dir, "rep_activity", "activity_log")
    )


def approx_account_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: list[date] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct accounts reached per contact type by month, by quarter and overall.

    The monthly sketches are persisted. If `periods` is given, only those months are recomputed.
    """
    months = [first_of_month(day) for day in periods] if periods else None
    activity_log = read_table(spark, data_dir, "activity_log")
    sketches = contacts.build_monthly_coverage_sketches(activity_log, months)
    table_path = JobOutputs(spark, out_dir).tables / "coverage_sketches"
    table = PartitionedTable(table_path, sketches.schema, "month")
    table.replace(sketches, months)
    return contacts.coverage(table.read())


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that receive at least 5% of a team's contacts.

    This shows where a team's effort is concentrated. Counts are approximate, with an error of at
    most 1% of the team's total.
    """
    return contacts.find_most_contacted_accounts(
        *read_tables(spark, data_dir, "activity_log", "reps")
    )
