"""KPIs, rankings and trends from the weekly counters that reps report."""

from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    growth_percent,
    money_sum_or_zero,
    coalesce_zero,
    percent,
)
from revtally.functions.periods import in_last_weeks, in_date_range, week_start
from revtally.functions.sales import activity_flag
from revtally.operators.ranking import with_global_ranking, with_group_ranking
from revtally.operators.sequences import SkewAwareWindow
from revtally.storage.scratch import materialize

REP_COLUMNS = ["rep_id", "rep_name", "manager_name"]


def aggregate_weekly_activity(
    activity: DataFrame, revenue: str = "booking_value"
) -> DataFrame:
    """Sum the four counters and revenue per rep and week, with the input row count as `records`."""
    return activity.groupBy(*REP_COLUMNS, "week_start_date").agg(
        F.sum("calls_made").alias("total_calls"),
        F.sum("meetings_booked").alias("total_meetings"),
        F.sum("proposals_sent").alias("total_proposals"),
        F.sum("deals_closed").alias("total_closed"),
        F.sum(revenue).alias("revenue"),
        F.count("*").alias("records"),
    )


def compute_weekly_kpis(activity: DataFrame, as_of: date, weeks: int = 4) -> DataFrame:
    """Compute weekly totals, conversion rates and performance band per rep for recent weeks."""
    return (
        aggregate_weekly_activity(
            activity.filter(in_last_weeks("week_start_date", as_of, weeks))
        )
        .drop("records")
        .withColumnRenamed("revenue", "total_booking_value")
        .withColumns(
            {
                "call_to_meeting_pct": percent("total_meetings", "total_calls"),
                "call_to_close_pct": percent("total_closed", "total_calls"),
                "proposal_to_close_pct": percent("total_closed", "total_proposals"),
            }
        )
        .withColumn(
            "performance_band", policy.PERFORMANCE_BANDS.of("call_to_close_pct")
        )
        .orderBy(F.desc("week_start_date"), F.desc("total_closed"), *REP_COLUMNS)
    )


def rank_reps_by_bookings(
    activity: DataFrame, as_of: date, weeks: int = 4
) -> DataFrame:
    """Rank reps by booking value over the last `weeks` weeks, per team and organisation-wide."""
    rep_totals = materialize(
        activity.filter(in_last_weeks("week_start_date", as_of, weeks))
        .groupBy(REP_COLUMNS)
        .agg(
            F.sum("calls_made").alias("total_calls"),
            F.sum("deals_closed").alias("total_closed"),
            F.sum("booking_value").alias("total_value"),
        )
    )
    org_ranked = with_global_ranking(rep_totals, "total_value", "org")
    return (
        with_group_ranking(
            org_ranked, "total_value", ["manager_name"], "team", source=rep_totals
        )
        .select(
            *REP_COLUMNS,
            "total_closed",
            "total_value",
            percent("total_closed", "total_calls").alias("close_rate"),
            "team_rank",
            "org_rank",
            percent("total_value", "team_total").alias("pct_of_team_bookings"),
        )
        .orderBy("manager_name", "team_rank", "rep_id", "rep_name")
    )


def _aggregate_reported_weeks(activity: DataFrame) -> DataFrame:
    """Aggregate totals per rep and week. Missing weeks are not gap-filled."""
    return activity.groupBy("rep_id", "rep_name", "week_start_date").agg(
        F.sum("calls_made").alias("calls"),
        F.sum("deals_closed").alias("closed"),
        F.sum("booking_value").alias("value"),
    )


def _build_week_sequences(source: DataFrame) -> SkewAwareWindow:
    return SkewAwareWindow(source, ["rep_id"], ["week_start_date", "rep_name"])


def compute_week_over_week(
    activity: DataFrame, drop_fraction: Decimal = policy.ACTIVITY_DROP_FRACTION
) -> DataFrame:
    """Compare each week with the rep's previous reported week, flagging sharp drops in calls.

    The input is scanned once: hot key detection and sampling for the sort's range bounds both use
    the materialized totals.
    """
    weekly_totals = materialize(_aggregate_reported_weeks(activity))
    rep_window = _build_week_sequences(weekly_totals)
    weekly_totals = rep_window.gather(weekly_totals, sorted_keys=True)
    return (
        rep_window.with_previous(
            weekly_totals, prev_calls="calls", prev_closed="closed", prev_value="value"
        )
        .withColumns(
            {
                "calls_wow_delta": F.col("calls") - F.col("prev_calls"),
                "closed_wow_delta": F.col("closed") - F.col("prev_closed"),
                "value_wow_growth_pct": growth_percent("value", "prev_value"),
                "activity_flag": activity_flag("calls", "prev_calls", drop_fraction),
            }
        )
        .orderBy("rep_id", F.desc("week_start_date"), "rep_name")
    )


def find_declining_reps(activity: DataFrame, weeks: int = 3) -> DataFrame:
    """Find reps with strictly decreasing calls over any `weeks` consecutive reported weeks."""
    if weeks < 2:
        raise ValueError("a decline takes at least two weeks")
    rep_window = _build_week_sequences(activity)
    weekly_totals = _aggregate_reported_weeks(rep_window.gather(activity))
    lag_columns = {
        f"calls_{offset}_before": ("calls", offset) for offset in range(1, weeks)
    }
    decline_conditions = [
        F.col(later) < F.col(earlier)
        for later, earlier in pairwise(["calls", *lag_columns])
    ]
    return (
        rep_window.with_previous(weekly_totals, **lag_columns)
        .filter(reduce(and_, decline_conditions))
        .select("rep_id", "rep_name")
        .distinct()
        .withColumn("flag", F.lit(policy.ACTIVITY_DECLINING.format(weeks=weeks)))
        .orderBy("rep_id", "rep_name")
    )


def compute_ranking_history(
    activity: DataFrame, first_run: date, last_run: date, weeks: int = 4
) -> DataFrame:
    """Compute the organisation-wide ranking as of each Monday from `first_run` to `last_run`.

    Each run covers the preceding `weeks` weeks. All runs are computed in one scan by exploding each
    row into the runs that cover it. `rank_gain` is the improvement since the previous week's run.
    """
    run_dates = [
        F.date_add(week_start("week_start_date"), 7 * n) for n in range(1, weeks + 1)
    ]
    run_totals = materialize(
        activity.filter(
            in_date_range(
                "week_start_date", first_run - timedelta(weeks=weeks), last_run
            )
        )
        .dropna(subset="rep_id")
        .withColumn("run_date", F.explode(F.array(run_dates)))
        .filter(F.col("run_date").between(first_run, last_run))
        .groupBy("run_date", "rep_id")
        .agg(
            coalesce_zero(F.sum("deals_closed")).alias("total_closed"),
            money_sum_or_zero("booking_value").alias("total_value"),
        )
    )
    rep_window = Window.partitionBy("rep_id").orderBy("run_date")
    was_ranked_last_week = F.lag("run_date").over(rep_window) == F.date_sub(
        "run_date", 7
    )
    rank_gain = F.lag("org_rank").over(rep_window) - F.col("org_rank")
    return with_group_ranking(run_totals, "total_value", ["run_date"], "org").select(
        *run_totals.columns,
        "org_rank",
        F.when(was_ranked_last_week, rank_gain).alias("rank_gain"),
    )
