"""Jobs for won bookings, quotas and commissions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtally.policy import DEFAULT_REPORT_DATE
from revtally.reports import bookings, commission, deal_changes, quota
from revtally.sources.tables import read_table, read_tables

BOOKINGS_AND_QUOTA = ("revenue_bookings", "commission_quota")


def bookings_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate won bookings by rep and month, with YTD total, quota attainment and growth.

    The attainment band shows who is on target. A month without a quota counts as below target.
    """
    return bookings.monthly_bookings(*read_tables(spark, data_dir, *BOOKINGS_AND_QUOTA))


def bookings_team_share(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute each rep's share of this year's won bookings within the team and the organisation.

    A rep who changed manager appears once per team, with the bookings won in that team.
    """
    return bookings.compute_team_shares(
        read_table(spark, data_dir, "revenue_bookings"), as_of
    )


def bookings_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wins within 30, 60 and 90 days, days to close and win rate by deal creation month.

    Comparing cohorts shows whether deals are closing faster or more often than they used to.
    """
    return bookings.compute_deal_cohorts(
        read_table(spark, data_dir, "revenue_bookings")
    )


def quiet_reps(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Find reps who won a deal last quarter but none this quarter, for performance review."""
    return bookings.find_lapsed_reps(
        *read_tables(spark, data_dir, "revenue_bookings", "reps"), as_of
    )


def rollup_region_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leadership rollup of won revenue, deals and largest deal by region and quarter."""
    return bookings.aggregate_bookings_by_region_quarter(
        read_table(spark, data_dir, "revenue_bookings")
    )


def approx_deal_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of won deal size and days to close by region and product.

    Unlike the mean, percentiles are robust to a few mistyped amounts.
    """
    return bookings.compute_deal_size_quantiles(
        read_table(spark, data_dir, "revenue_bookings")
    )


def consistent_performers(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Find reps who met quota in every month with bookings this year, over at least three months.

    This is the recognition list. Months without a won deal or a quota row are excluded.
    """
    tables = read_tables(
        spark, data_dir, "revenue_bookings", "reps", "commission_quota"
    )
    return quota.find_consistent_reps(*tables, as_of)


def quota_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every streak of three or more consecutive months in which a rep met quota.

    Streaks can span year boundaries. A month without a quota ends the streak.
    """
    return quota.find_quota_streaks(*read_tables(spark, data_dir, *BOOKINGS_AND_QUOTA))


def quota_coverage(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Compute each rep's remaining quota for this quarter and its open pipeline coverage.

    Not every deal is won, so a rep needs 3x coverage to count as well covered. This gives early
    warning of a missed quota. Deals are deduplicated to their latest record.
    """
    bookings_extract, quotas = read_tables(spark, data_dir, *BOOKINGS_AND_QUOTA)
    latest_deals = deal_changes.get_latest_deals(
        bookings_extract, (*deal_changes.BOOKING_VALUE_COLUMNS, "created_date")
    )
    return quota.compute_pipeline_coverage(latest_deals, quotas, as_of)


def commission_tiered_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tiered commission by rep and month, with YTD total, share of payout and rank.

    The month's won value determines the tier, and that tier's rate applies to the whole amount.
    """
    return commission.build_tiered_register(
        read_table(spark, data_dir, "revenue_bookings")
    )


def commission_from_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment, commission and status for each quota row, using its own flat rate."""
    quotas = read_table(spark, data_dir, "commission_quota").withColumnsRenamed(
        {"quota_month": "month", "monthly_quota": "quota"}
    )
    return commission.with_flat_rate_commission(quotas)


def commission_rule_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tiered commission with each rep's flat-rate commission on the same monthly bookings.

    The gap is the monthly and year-to-date cost of switching from flat rates to volume tiers.
    """
    return commission.compare_tiered_to_flat_rate(
        *read_tables(spark, data_dir, *BOOKINGS_AND_QUOTA)
    )


def commission_true_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payroll true-ups and clawbacks against the tiered commission register.

    Adjustments for duplicate rows that were paid are reported separately from those for later deal
    changes. The tier rate applies to the whole month, so reopening one deal can claw back more
    than that deal's own commission.
    """
    bookings_extract, updates = read_tables(
        spark, data_dir, "revenue_bookings", "deal_updates"
    )
    return commission.compute_true_ups(
        bookings_extract, deal_changes.restate_monthly_wins(bookings_extract, updates)
    )


def bookings_three_way_tieout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rep-months whose bookings differ between the deal, forecast and commission systems.

    Run this before commissions are paid. If two systems agree, the third is named as the outlier.
    """
    table_names = ("revenue_bookings", "forecasting_data", "commission_quota")
    return commission.reconcile_three_way(*read_tables(spark, data_dir, *table_names))
