"""Reports comparing bookings and activity with quota.

Before joining, facts are aggregated to the quota grain and quotas are deduplicated to one row per
rep and month, so duplicate or revised quota rows never cause join fan-out.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    money_difference,
    money_sum,
    coalesce_zero,
    percent,
)
from revtally.functions.periods import in_quarter, in_year, month_start
from revtally.functions.sales import is_active_deal, is_won
from revtally.operators.joins import (
    LEFT_ONLY,
    MATCHED,
    full_join_many_to_one,
    full_join_one_to_one,
    has_join_side,
)

REP_MONTH_KEYS = ["rep_id", "month_start"]


def get_monthly_quotas(
    quota: DataFrame, month: str = "quota_month", amount: str = "monthly_quota"
) -> DataFrame:
    """Deduplicate to one `quota` per rep and calendar month, keeping the maximum."""
    by_rep_month = quota.groupBy("rep_id", month_start(month).alias("month_start"))
    return by_rep_month.agg(F.max(amount).alias("quota"))


def aggregate_monthly_wins(bookings: DataFrame) -> DataFrame:
    """Return `won_value` per rep and booking month, or null if all deal values are null."""
    won_deals = bookings.filter(is_won()).dropna(subset=["rep_id", "booking_date"])
    by_rep_month = won_deals.groupBy(
        "rep_id", month_start("booking_date").alias("month_start")
    )
    return by_rep_month.agg(F.sum("booking_value").alias("won_value"))


def find_consistent_reps(
    bookings: DataFrame,
    reps: DataFrame,
    quota: DataFrame,
    as_of: date,
    min_months: int = 3,
) -> DataFrame:
    """Return reps who met quota in every month this year that has both a win and a quota row."""
    monthly_wins = aggregate_monthly_wins(
        bookings.filter(in_year("booking_date", as_of))
    )
    monthly_quotas = get_monthly_quotas(quota.filter(in_year("quota_month", as_of)))
    # Decimal sums are order-independent. Round off the trailing digits first so that a mean exactly
    # on a rounding midpoint, such as that of 1/3 and 2/3, rounds in the correct direction.
    attainment = F.try_divide(F.col("won_value").cast("decimal(22,2)"), "quota")
    avg_attainment_pct = F.round(F.avg(attainment.cast("decimal(30,14)")), 12) * 100
    return (
        monthly_wins.join(monthly_quotas, REP_MONTH_KEYS)
        .groupBy("rep_id")
        .agg(
            F.count("*").alias("months_with_data"),
            F.count_if(F.col("won_value") >= F.col("quota")).alias("months_on_target"),
            F.round(avg_attainment_pct, 1).cast("double").alias("avg_attainment_pct"),
        )
        .filter(F.col("months_with_data") >= min_months)
        .filter(F.col("months_on_target") == F.col("months_with_data"))
        .join(reps, "rep_id")
        .select(
            "rep_id",
            "rep_name",
            "manager_name",
            "months_with_data",
            "months_on_target",
            "avg_attainment_pct",
            F.lit(policy.CONSISTENT_PERFORMER).alias("recognition_flag"),
        )
        .orderBy(F.desc("avg_attainment_pct"), "rep_id")
    )


def find_quota_streaks(
    bookings: DataFrame, quota: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find streaks of at least `min_months` consecutive months where a rep met a positive quota."""
    on_target_months = (
        aggregate_monthly_wins(bookings)
        .join(get_monthly_quotas(quota), REP_MONTH_KEYS)
        .filter((F.col("quota") > 0) & (F.col("won_value") >= F.col("quota")))
    )
    # Gaps and islands: subtracting the row number maps all months of a streak to the same date.
    row_number = F.row_number().over(
        Window.partitionBy("rep_id").orderBy("month_start")
    )
    return (
        on_target_months.withColumn("run", F.add_months("month_start", -row_number))
        .groupBy("rep_id", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            money_sum("won_value").alias("streak_value"),
            money_sum("quota").alias("streak_quota"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def compute_pipeline_coverage(
    bookings: DataFrame, quota: DataFrame, as_of: date
) -> DataFrame:
    """Compute remaining quota and active pipeline coverage per rep with a quota this quarter."""
    quota_totals = (
        get_monthly_quotas(quota.filter(in_quarter("quota_month", as_of)))
        .dropna()
        .groupBy("rep_id")
        .agg(F.sum("quota").alias("quota"))
    )
    is_won_in_quarter = is_won() & in_quarter("booking_date", as_of)
    is_active = is_active_deal(as_of)
    deal_totals = (
        bookings.filter(is_won_in_quarter | is_active)
        .groupBy("rep_id")
        .agg(
            F.sum(F.when(is_won_in_quarter, F.col("booking_value"))).alias("won_value"),
            F.sum(F.when(is_active, F.col("booking_value"))).alias("live_value"),
        )
    )
    remaining_quota = F.greatest(money_difference("quota", "won_value"), F.lit(0))
    quota_met_label = F.when(remaining_quota == 0, policy.QUOTA_MET)
    return (
        quota_totals.join(deal_totals, "rep_id", "left")
        .fillna(0)
        .withColumn("remaining", remaining_quota)
        .withColumn("coverage_pct", percent("live_value", "remaining"))
        .withColumn(
            "coverage",
            quota_met_label.otherwise(policy.COVERAGE_BANDS.of("coverage_pct")),
        )
    )


def compare_activity_to_quota(activity: DataFrame, quota: DataFrame) -> DataFrame:
    """Full outer join activity and quota totals per rep; `side` marks reps in only one table."""
    activity_totals = activity.groupBy("rep_id").agg(
        F.sum("calls_made").alias("total_calls"),
        F.sum("meetings_booked").alias("total_meetings"),
        F.sum("proposals_sent").alias("total_proposals"),
        F.sum("deals_closed").alias("total_closed"),
        F.sum("booking_value").alias("total_value"),
    )
    quota_totals = (
        get_monthly_quotas(quota.dropna(subset=["quota_month", "monthly_quota"]))
        .groupBy("rep_id")
        .agg(F.count("*").alias("quota_months"), F.sum("quota").alias("total_quota"))
    )
    return full_join_one_to_one(activity_totals, quota_totals, ["rep_id"]).fillna(
        {"quota_months": 0}
    )


def route_won_deals(bookings: DataFrame, quota: DataFrame) -> DataFrame:
    """Full outer join won deals to monthly quotas and label each row with a `route`.

    `route` is 'matched', 'no_quota' or 'no_bookings'. Unmatched rows from both sides are kept.
    """
    won_deals = bookings.filter(is_won()).select(
        "deal_id",
        "rep_id",
        month_start("booking_date").alias("month_start"),
        "booking_value",
    )
    route = F.when(has_join_side(MATCHED), "matched").when(
        has_join_side(LEFT_ONLY), "no_quota"
    )
    return full_join_many_to_one(
        won_deals, get_monthly_quotas(quota), REP_MONTH_KEYS
    ).select(
        route.otherwise("no_bookings").alias("route"),
        *won_deals.columns,
        F.col("quota").alias("monthly_quota"),
    )


def count_bookings_rows_by_stage(bookings: DataFrame, quota: DataFrame) -> DataFrame:
    """Return one row of counts by stage: extract, join to raw quota rows, range check, won filter.

    The joined rows are counted without materializing them: for each rep and month, the count is
    the number of deals times the number of quota rows.
    """
    is_in_range = F.col("booking_value").between(*policy.BOOKING_VALUE_RANGE)
    deal_counts = bookings.groupBy(
        "rep_id", month_start("booking_date").alias("month_start")
    ).agg(
        F.count("*").alias("deals"),
        F.count_if(is_in_range).alias("plausible"),
        F.count_if(is_in_range & is_won()).alias("won"),
    )
    quota_counts = quota.groupBy(
        "rep_id", month_start("quota_month").alias("month_start")
    ).count()
    fan_out = F.coalesce("count", F.lit(1))
    return deal_counts.join(quota_counts, REP_MONTH_KEYS, "left").agg(
        coalesce_zero(F.sum("deals")).alias("raw_extract"),
        coalesce_zero(F.sum(F.col("deals") * fan_out)).alias("after_join"),
        coalesce_zero(F.sum(F.col("plausible") * fan_out)).alias("after_validation"),
        coalesce_zero(F.sum(F.col("won") * fan_out)).alias("final_output"),
    )
