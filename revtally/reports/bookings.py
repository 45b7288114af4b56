"""Won bookings by month, team, cohort and region."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    growth_percent,
    percent,
    rounded_quotient,
)
from revtally.functions.periods import in_quarter, in_year, month_start
from revtally.functions.sales import is_won
from revtally.operators.joins import lookup_join
from revtally.operators.ranking import with_group_ranking
from revtally.operators.sequences import SkewAwareWindow
from revtally.reports.quota import REP_MONTH_KEYS, get_monthly_quotas
from revtally.storage.scratch import materialize_with_metrics


def monthly_bookings(bookings: DataFrame, quota: DataFrame) -> DataFrame:
    """Compute won bookings per rep and month, with year-to-date total, attainment and growth.

    A rep with several regions, managers or name spellings in a month gets one row for each.
    Growth is relative to the rep's previous row, which may not be the previous calendar month.
    """
    won_deals = bookings.filter(is_won())
    rep_columns = ["rep_id", "rep_name", "manager_name", "region"]
    monthly = (
        won_deals.groupBy(
            *rep_columns, month_start("booking_date").alias("month_start")
        )
        .agg(
            F.sum("booking_value").alias("monthly_value"),
            F.count("*").alias("deal_count"),
            F.count("booking_value").alias("valued_deals"),
        )
        .withColumns({"yr": F.year("month_start"), "mn": F.month("month_start")})
    )
    rep_window = SkewAwareWindow(
        won_deals, ["rep_id"], ["yr", "mn", "region", "manager_name", "rep_name"]
    )
    monthly = rep_window.with_previous(monthly, prev_value="monthly_value")
    monthly = rep_window.with_running_sum(
        monthly, restart="yr", ytd_bookings="monthly_value"
    )
    return (
        lookup_join(monthly, get_monthly_quotas(quota), REP_MONTH_KEYS)
        .select(
            *rep_columns,
            "yr",
            "mn",
            "monthly_value",
            "deal_count",
            rounded_quotient("monthly_value", "valued_deals", 2)
            .cast(MONEY_TYPE)
            .alias("avg_deal_size"),
            F.col("ytd_bookings").cast(MONEY_TOTAL_TYPE),
            percent("monthly_value", "quota").alias("quota_attainment_pct"),
            growth_percent("monthly_value", "prev_value").alias("mom_growth_pct"),
        )
        .withColumn(
            "attainment_band", policy.ATTAINMENT_BANDS.of("quota_attainment_pct")
        )
        .orderBy("yr", "mn", F.desc("monthly_value"), *rep_columns)
    )


def compute_team_shares(bookings: DataFrame, as_of: date) -> DataFrame:
    """Compute each rep's team rank and share of team and organisation won bookings this year."""
    rep_totals, org_metrics = materialize_with_metrics(
        bookings.filter(is_won() & in_year("booking_date", as_of))
        .groupBy("manager_name", "rep_id", "rep_name")
        .agg(F.sum("booking_value").alias("total_bookings")),
        total=F.sum("total_bookings"),
    )
    return (
        with_group_ranking(rep_totals, "total_bookings", ["manager_name"], "team")
        .withColumn("org_total", F.lit(org_metrics["total"]).cast(MONEY_TOTAL_TYPE))
        .select(
            *rep_totals.columns,
            F.col("team_total").cast(MONEY_TOTAL_TYPE),
            percent("total_bookings", "team_total").alias("pct_of_team"),
            percent("total_bookings", "org_total").alias("pct_of_org"),
            "team_rank",
        )
        .orderBy("manager_name", "team_rank", "rep_id", "rep_name")
    )


def compute_deal_cohorts(
    bookings: DataFrame, horizon_days: tuple[int, ...] = (30, 60, 90)
) -> DataFrame:
    """Group deals into cohorts by creation month and count wins within each horizon and overall."""
    days_to_win = F.when(is_won(), F.datediff("booking_date", "created_date"))
    avg_days_to_win = rounded_quotient("sum(days_to_win)", "count(days_to_win)", 1)
    return (
        bookings.withColumn("days_to_win", days_to_win)
        .groupBy(
            F.year("created_date").alias("cohort_yr"),
            F.month("created_date").alias("cohort_mn"),
        )
        .agg(
            F.count("*").alias("deals_created"),
            *[
                F.count_if(days_to_win <= days).alias(f"closed_{days}d")
                for days in horizon_days
            ],
            F.count_if(is_won()).alias("total_closed"),
            avg_days_to_win.cast("double").alias("avg_days_to_close"),
        )
        .withColumn("win_rate_pct", percent("total_closed", "deals_created"))
        .orderBy("cohort_yr", "cohort_mn")
    )


def find_lapsed_reps(bookings: DataFrame, reps: DataFrame, as_of: date) -> DataFrame:
    """Find reps who won a deal last quarter but none this quarter, using a single bookings scan."""
    in_current_quarter = in_quarter("booking_date", as_of)
    lapsed_reps = (
        bookings.filter(
            is_won() & (in_quarter("booking_date", as_of, -1) | in_current_quarter)
        )
        .groupBy("rep_id")
        .agg(F.bool_or(in_current_quarter).alias("won_this_quarter"))
        .filter(~F.col("won_this_quarter"))
    )
    return (
        reps.join(lapsed_reps, "rep_id", "left_semi")
        .select(
            "rep_id",
            "rep_name",
            "manager_name",
            F.lit(policy.NO_WINS_THIS_QUARTER).alias("status"),
        )
        .orderBy("manager_name", "rep_id")
    )


def aggregate_bookings_by_region_quarter(bookings: DataFrame) -> DataFrame:
    """Aggregate won revenue, deal count and maximum deal size per region and calendar quarter."""
    return (
        bookings.filter(is_won())
        .groupBy(
            "region",
            F.year("booking_date").alias("yr"),
            F.quarter("booking_date").alias("qtr"),
        )
        .agg(
            F.sum("booking_value").alias("revenue"),
            F.count("*").alias("deals"),
            F.max("booking_value").alias("max_deal_size"),
        )
    )


def compute_deal_size_quantiles(
    bookings: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate percentiles of won deal size and days to close per region and product.

    Each estimate is an actual value from its group, with a relative rank error of at most
    1/accuracy.
    """
    days_to_close = F.datediff("booking_date", "created_date")
    metric_specs = {
        "value": (F.col("booking_value"), (50, 90, 99)),
        "days": (days_to_close, (50, 90)),
    }
    estimates = []
    for name, (metric, percentiles) in metric_specs.items():
        quantiles = F.percentile_approx(
            metric, [pct / 100 for pct in percentiles], accuracy
        )
        estimates += [
            quantiles[i].alias(f"{name}_p{pct}") for i, pct in enumerate(percentiles)
        ]
    return (
        bookings.filter(is_won())
        .dropna(subset=["booking_value", "created_date", "booking_date"])
        .groupBy("region", "product_type")
        .agg(F.count("*").alias("deals"), *estimates)
    )
