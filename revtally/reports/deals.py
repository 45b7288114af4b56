"""Sales pipeline reports: deal health, aging, value outliers, quarter outlook and stage funnel."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    money_sum_or_zero,
    coalesce_zero,
    percent,
    ratio,
)
from revtally.functions.periods import first_of_month, in_quarter, month_start
from revtally.functions.sales import count_contacts, is_closed, is_active_deal, is_won
from revtally.operators.joins import lookup_join, salted_lookup_join
from revtally.operators.ranking import compute_median_bounds
from revtally.operators.sorting import sort_with_salt
from revtally.storage.scratch import materialize


def open_deal_health(
    bookings: DataFrame,
    activity_log: DataFrame,
    as_of: date,
    *,
    exceptions_only: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Return open deals whose account has no recent contact, by days since activity descending.

    With `strict`, ambiguous deals are included: a null status counts as open, and an account whose
    contacts all have null dates counts as having no activity. Set `exceptions_only` to False to
    include active deals as well.
    """
    account_activity = activity_log.groupBy("account_id").agg(
        F.max("activity_date").alias("last_activity_date"),
        F.datediff(F.lit(as_of), F.max("activity_date")).alias("days_since_activity"),
        count_contacts("meeting").alias("meetings_held"),
        count_contacts("proposal_sent").alias("proposals_sent"),
    )
    is_open = ~is_closed().eqNullSafe(True) if strict else ~is_closed()
    open_deals = bookings.filter(is_open).select(
        "account_id", "deal_id", "booking_value", "stage", "created_date"
    )
    has_no_activity = F.isnull("last_activity_date" if strict else "meetings_held")
    staleness = policy.STALENESS_BANDS.of("days_since_activity")
    deal_health = salted_lookup_join(
        open_deals, account_activity, ["account_id"]
    ).withColumn(
        "deal_health", F.when(has_no_activity, policy.NO_ACTIVITY).otherwise(staleness)
    )
    if exceptions_only:
        deal_health = deal_health.filter(
            F.col("deal_health") != policy.STALENESS_BANDS.otherwise
        )
    return sort_with_salt(deal_health, F.desc("days_since_activity"), "deal_id")


def build_month_end_snapshots(
    bookings: DataFrame,
    as_of: date,
    num_months: int,
    age_thresholds: tuple[int, ...] = (30, 60, 90),
) -> DataFrame:
    """Aggregate open deals per region at each of the `num_months` month ends before `as_of`.

    Deals are pre-aggregated by region, creation date and last open month before being exploded to
    month ends, so the explode does not grow with the number of deals.
    """
    first_month, last_month = (
        F.lit(first_of_month(as_of, offset)) for offset in (-num_months, -1)
    )
    month_before_close = F.add_months(month_start("booking_date"), -1)
    open_intervals = (
        bookings.dropna(subset=["created_date", "booking_status"])
        .filter(~is_closed() | F.isnotnull("booking_date"))
        .withColumn(
            "last_month", F.least(last_month, F.when(is_closed(), month_before_close))
        )
        .groupBy("region", "created_date", "last_month")
        .agg(F.count("*").alias("deals"), F.sum("booking_value").alias("value"))
        .withColumn("first_month", F.greatest(first_month, month_start("created_date")))
        .filter(F.col("first_month") <= F.col("last_month"))
    )
    open_months = F.sequence("first_month", "last_month", F.expr("interval 1 month"))
    age_days = F.datediff("month_end", "created_date")
    return (
        open_intervals.withColumn("month", F.explode(open_months))
        .withColumn("month_end", F.last_day("month"))
        .groupBy("month_end", "region")
        .agg(
            F.sum("deals").alias("open_deals"),
            money_sum_or_zero("value").alias("open_value"),
            *[
                F.sum(F.when(age_days > days, F.col("deals")).otherwise(0)).alias(
                    f"over_{days}d"
                )
                for days in age_thresholds
            ],
        )
    )


def find_deal_value_outliers(bookings: DataFrame, mad_threshold: int = 8) -> DataFrame:
    """Find deals whose value is more than `mad_threshold` MADs from their product's median.

    The median and the median absolute deviation (MAD) are both exact lower medians, computed from
    a single histogram of the values.
    """
    product_keys = ["product_type"]
    deals = bookings.dropna(subset="booking_value").select(
        "deal_id", *product_keys, "booking_value"
    )
    histogram = materialize(deals.groupBy(*product_keys, "booking_value").count())
    medians = compute_median_bounds(histogram, "booking_value", product_keys).select(
        *product_keys, F.col("lower_middle").alias("median_value")
    )
    abs_deviation = F.abs(F.col("booking_value") - F.col("median_value"))
    deviation_histogram = (
        lookup_join(histogram, materialize(medians), product_keys, match_nulls=True)
        .groupBy(*medians.columns, abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    product_stats = compute_median_bounds(
        deviation_histogram, "distance", medians.columns
    ).select(*medians.columns, F.col("lower_middle").alias("median_deviation"))
    direction = F.when(
        F.col("booking_value") > F.col("median_value"), "high"
    ).otherwise("low")
    return (
        salted_lookup_join(
            deals, materialize(product_stats), product_keys, match_nulls=True
        )
        .filter(abs_deviation > mad_threshold * F.col("median_deviation"))
        .withColumn("side", direction)
    )


def compute_quarter_outlook(bookings: DataFrame, as_of: date) -> DataFrame:
    """Sum this quarter's wins and recent open deals, weighted by product win rate, per manager.

    Win rates and team totals are computed from a single scan.
    """
    won_this_quarter = is_won() & in_quarter("booking_date", as_of)
    is_active = is_active_deal(as_of)
    value = F.col("booking_value")
    team_product_totals = materialize(
        bookings.groupBy("manager_name", "product_type").agg(
            F.count_if(is_won()).alias("won"),
            F.count_if(is_closed()).alias("closed"),
            F.count_if(won_this_quarter | is_active).alias("in_outlook"),
            F.sum(F.when(won_this_quarter, value)).alias("won_value"),
            F.count_if(is_active).alias("live_deals"),
            F.sum(F.when(is_active, value)).alias("live_value"),
        )
    )
    win_rates = team_product_totals.groupBy("product_type").agg(
        ratio(F.sum("won"), F.sum("closed")).alias("win_rate")
    )
    return (
        lookup_join(
            team_product_totals.filter(F.col("in_outlook") > 0),
            win_rates,
            ["product_type"],
            match_nulls=True,
        )
        .groupBy("manager_name")
        .agg(
            money_sum_or_zero("won_value").alias("won_value"),
            F.sum("live_deals").alias("live_deals"),
            money_sum_or_zero("live_value").alias("live_value"),
            coalesce_zero(F.sum(F.col("live_value") * F.col("win_rate"))).alias(
                "weighted_value"
            ),
        )
        .withColumn("outlook", F.col("won_value") + F.col("weighted_value"))
    )


def compute_stage_funnel(
    bookings: DataFrame, stages: tuple[str, ...] = policy.STAGES
) -> DataFrame:
    """Count the closed deals that reached, and were lost at, each stage per product.

    A won deal counts as having passed every stage. Lost deals with an unknown stage are excluded,
    as are open deals, which may still advance.
    """
    stage_names = F.lit(list(stages))
    exit_position = F.when(is_won(), len(stages) + 1).otherwise(
        F.array_position(stage_names, F.col("stage"))
    )
    exit_totals = (
        bookings.filter(is_closed() & (exit_position > 0))
        .groupBy("product_type", exit_position.alias("ended_at"))
        .agg(F.count("*").alias("deals"), F.sum("booking_value").alias("value"))
    )
    stage_order = F.col("stage_order")
    ended_at = F.col("ended_at")
    deal_count = F.col("deals")
    return (
        exit_totals.select("*", F.posexplode(stage_names).alias("position", "stage"))
        .withColumn("stage_order", F.col("position") + 1)
        .groupBy("product_type", "stage_order", "stage")
        .agg(
            F.sum(F.when(ended_at >= stage_order, deal_count).otherwise(0)).alias(
                "reached"
            ),
            F.sum(F.when(ended_at == stage_order, deal_count).otherwise(0)).alias(
                "lost"
            ),
            money_sum_or_zero(F.when(ended_at == stage_order, F.col("value"))).alias(
                "lost_value"
            ),
        )
        .withColumn("conversion_pct", percent("reached - lost", "reached"))
    )
