"""Recurring weekly and monthly reports built from the records of the delivered files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    growth_percent,
    money_difference,
    money_sum,
    percent,
)
from revtally.functions.periods import month_start
from revtally.functions.sales import activity_flag, is_won
from revtally.operators.joins import lookup_join
from revtally.operators.sequences import SkewAwareWindow
from revtally.reports.activity import REP_COLUMNS
from revtally.reports.formulas import with_deal_age
from revtally.reports.quota import REP_MONTH_KEYS


def activity_dashboard(weeks: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return weekly totals with the close rate and revenue as a percentage of the monthly quota."""
    weeks_with_month = weeks.withColumn("month_start", month_start("week_start_date"))
    return lookup_join(weeks_with_month, quotas, REP_MONTH_KEYS).select(
        *REP_COLUMNS,
        "total_calls",
        "total_meetings",
        "total_proposals",
        "total_closed",
        percent("total_closed", "total_calls").alias("call_to_close_pct"),
        "revenue",
        "quota",
        percent("revenue", "quota", places=1).alias("attainment_pct"),
        "week_start_date",
    )


def build_progression_tracker(weeks: DataFrame) -> DataFrame:
    """Return weekly totals with the change since each rep's previous reported week."""
    totals = weeks.select(
        *REP_COLUMNS,
        "week_start_date",
        F.col("total_calls").alias("calls"),
        F.col("total_meetings").alias("meetings"),
        F.col("total_closed").alias("closed"),
        "revenue",
    )
    rep_window = SkewAwareWindow(
        totals, ["rep_id"], ["week_start_date", "manager_name", "rep_name"]
    )
    return rep_window.with_previous(
        totals, prev_calls="calls", prev_closed="closed", prev_revenue="revenue"
    ).select(
        *totals.columns,
        (F.col("calls") - F.col("prev_calls")).alias("calls_wow_delta"),
        (F.col("closed") - F.col("prev_closed")).alias("closed_wow_delta"),
        growth_percent("revenue", "prev_revenue").alias("revenue_wow_growth_pct"),
        activity_flag("calls", "prev_calls").alias("activity_flag"),
    )


def aggregate_won_deals_by_month(won_deals: DataFrame) -> DataFrame:
    """Compute total amount, record count and average deal age per rep and close month."""
    return (
        with_deal_age(won_deals)
        .groupBy("rep_id", month_start("close_date").alias("booking_month"))
        .agg(
            F.min("rep_name").alias("rep_name"),
            F.min("manager_name").alias("manager_name"),
            F.sum("amount").alias("amount"),
            F.count("*").alias("records"),
            F.avg("deal_age_days").alias("avg_deal_age_days"),
        )
    )


def aggregate_won_deals_by_quarter(won_deals: DataFrame) -> DataFrame:
    """Compute revenue, record count and maximum deal size per region and close quarter."""
    quarter_cols = (
        F.year("close_date").alias("yr"),
        F.quarter("close_date").alias("qtr"),
    )
    return won_deals.groupBy("region", *quarter_cols).agg(
        F.sum("amount").alias("revenue"),
        F.count("*").alias("records"),
        F.max("amount").alias("max_deal_size"),
    )


def aggregate_sponsor_revenue(sponsorships: DataFrame) -> DataFrame:
    """Compute sponsorship revenue and record count per account."""
    return sponsorships.groupBy("account_id").agg(
        F.min("account_name").alias("account_name"),
        F.sum("sponsorship_revenue").alias("sponsorship_revenue"),
        F.count("*").alias("records"),
    )


def aggregate_won_deals_by_account(deals: DataFrame) -> DataFrame:
    """Sum the amount of won deals per account."""
    return (
        deals.filter(is_won())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("booked_revenue"))
    )


def build_revenue_view(
    sponsor_revenue: DataFrame, booked_revenue: DataFrame
) -> DataFrame:
    """Left join sponsor revenue to won bookings and flag rows 'ok', 'variance' or 'unmatched'."""
    discrepancy = F.abs(money_difference("sponsorship_revenue", "booked_revenue"))
    flag = (
        F.when(F.isnull("booked_revenue"), "unmatched")
        .when(discrepancy > policy.VARIANCE_TOLERANCE, "variance")
        .otherwise("ok")
    )
    return (
        sponsor_revenue.drop("records")
        .join(booked_revenue, "account_id", "left")
        .withColumns({"discrepancy": discrepancy, "flag": flag})
    )


def diff_exceptions_between_runs(
    sponsorships: DataFrame, deals: DataFrame
) -> DataFrame:
    """Return accounts flagged in either run, with a `state` of 'new', 'standing' or 'cleared'.

    The boolean columns `this_run` and `previous_run` mark which runs a record belongs to, so both
    runs are aggregated in a single shuffle.
    """
    common_cols = ("account_id", "this_run", "previous_run")
    entries = sponsorships.select(*common_cols, "sponsorship_revenue").unionByName(
        deals.filter(is_won()).select(*common_cols, "amount"), allowMissingColumns=True
    )

    def build_run_metrics(run_col: str) -> dict[str, Column]:
        sponsorship_total, booked_total = (
            money_sum(F.when(F.col(run_col), F.col(name)))
            for name in ("sponsorship_revenue", "amount")
        )
        discrepancy = F.abs(money_difference(sponsorship_total, booked_total))
        return {
            "sponsorship_revenue": sponsorship_total,
            "booked_revenue": booked_total,
            "discrepancy": discrepancy,
            "flag": F.when(
                sponsorship_total.isNull() != booked_total.isNull(), "unmatched"
            )
            .when(discrepancy > policy.VARIANCE_TOLERANCE, "variance")
            .otherwise("ok"),
        }

    current = build_run_metrics("this_run")
    previous = build_run_metrics("previous_run")
    aggregates = current | {
        f"prev_{name}": previous[name] for name in ("discrepancy", "flag")
    }
    is_ok = F.col("flag") == "ok"
    was_ok = F.col("prev_flag") == "ok"
    return (
        entries.dropna(subset="account_id")
        .groupBy("account_id")
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .filter(~(is_ok & was_ok))
        .withColumn(
            "state", F.when(is_ok, "cleared").when(was_ok, "new").otherwise("standing")
        )
    )
