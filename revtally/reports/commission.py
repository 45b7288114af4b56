"""Commission reports for the two plans in use: volume tiers and per-rep flat rates."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    to_column,
    money_difference,
    money_sum_or_zero,
    coalesce_zero,
    percent,
)
from revtally.functions.bands import ThresholdBands
from revtally.functions.periods import month_start
from revtally.functions.sales import is_won
from revtally.operators.ranking import with_group_ranking, with_group_total
from revtally.operators.sequences import SkewAwareWindow
from revtally.reports.quota import REP_MONTH_KEYS, aggregate_monthly_wins
from revtally.storage.scratch import materialize


def _round_to_cents(amount: Column | str) -> Column:
    return F.round(to_column(amount), 2).cast(MONEY_TOTAL_TYPE)


def _year_to_date_window(month_col: str) -> WindowSpec:
    """Return a year-to-date window per rep.

    Expects one row per rep and month, so each window partition holds at most twelve rows.
    """
    return Window.partitionBy("rep_id", F.year(month_col)).orderBy(month_col)


def _aggregate_register_bookings(bookings: DataFrame) -> DataFrame:
    """Sum won bookings at the grain of the tiered register: rep, rep name, manager and month."""
    year_month = (
        F.year("booking_date").alias("yr"),
        F.month("booking_date").alias("mn"),
    )
    grouped = bookings.filter(is_won()).groupBy(
        "rep_id", "rep_name", "manager_name", *year_month
    )
    return grouped.agg(F.sum("booking_value").alias("monthly_bookings"))


def build_tiered_register(
    bookings: DataFrame, tiers: ThresholdBands = policy.COMMISSION_TIERS
) -> DataFrame:
    """Compute tiered commission per rep and month, with YTD total, share of payout and team rank.

    Sums, shares and ranks use the unrounded commissions; amounts are rounded to cents last.
    """
    monthly = materialize(_aggregate_register_bookings(bookings))
    commissions = monthly.withColumn(
        "earned", F.col("monthly_bookings") * tiers.of("monthly_bookings")
    )
    commissions = with_group_total(commissions, "earned", ["yr", "mn"], "payout")
    rep_window = SkewAwareWindow(
        monthly, ["rep_id"], ["mn", "manager_name", "rep_name"]
    )
    commissions = rep_window.with_running_sum(commissions, restart="yr", ytd="earned")
    return (
        with_group_ranking(
            commissions, "earned", ["manager_name", "yr", "mn"], "team", source=monthly
        )
        .select(
            *monthly.columns,
            _round_to_cents("earned").alias("commission_earned"),
            _round_to_cents("ytd").alias("ytd_commission"),
            percent("earned", "payout").alias("pct_of_monthly_commission"),
            F.col("team_dense_rank").alias("team_commission_rank"),
        )
        .orderBy(
            "yr",
            "mn",
            F.desc("commission_earned"),
            "rep_id",
            "rep_name",
            "manager_name",
        )
    )


def with_flat_rate_commission(commission_terms: DataFrame) -> DataFrame:
    """Add attainment, commission and status from `quota`, `actual_bookings` and the rep's rate."""
    return commission_terms.withColumns(
        {
            "attainment_pct": percent("actual_bookings", "quota", places=1),
            "commission_earned": _round_to_cents(
                F.col("actual_bookings") * F.col("commission_rate")
            ),
        }
    ).withColumn("status", policy.COMMISSION_STATUS_BANDS.of("attainment_pct"))


def build_flat_rate_register(commission_terms: DataFrame) -> DataFrame:
    """Compute each rep's flat-rate commission. Expects one input row per rep and `month`."""
    ytd_commission = F.sum("commission_earned").over(_year_to_date_window("month"))
    return with_flat_rate_commission(commission_terms).select(
        "rep_id",
        "month",
        "rep_name",
        "manager_name",
        "quota",
        "actual_bookings",
        "commission_rate",
        "attainment_pct",
        "commission_earned",
        ytd_commission.cast(MONEY_TOTAL_TYPE).alias("ytd_commission"),
        "status",
    )


def compare_tiered_to_flat_rate(
    bookings: DataFrame,
    quota: DataFrame,
    tiers: ThresholdBands = policy.COMMISSION_TIERS,
) -> DataFrame:
    """Compute tiered minus flat-rate commission on the same won bookings, per rep and month."""
    flat_rates = (
        quota.filter(F.col("commission_rate").between(*policy.COMMISSION_RATE_RANGE))
        .groupBy("rep_id", month_start("quota_month").alias("month_start"))
        .agg(F.max("commission_rate").alias("commission_rate"))
    )
    won_value = F.col("won_value")
    ytd_gap = F.sum("gap").over(_year_to_date_window("month_start"))
    return (
        aggregate_monthly_wins(bookings)
        .withColumn("won_value", coalesce_zero(won_value))
        .join(flat_rates, REP_MONTH_KEYS, "left")
        .withColumn("tiered", _round_to_cents(won_value * tiers.of(won_value)))
        .withColumn("flat", _round_to_cents(won_value * F.col("commission_rate")))
        .withColumn("gap", money_difference("tiered", "flat"))
        .withColumn("ytd_gap", coalesce_zero(ytd_gap.cast(MONEY_TOTAL_TYPE)))
    )


def compute_true_ups(
    bookings: DataFrame,
    restated_wins: DataFrame,
    tiers: ThresholdBands = policy.COMMISSION_TIERS,
) -> DataFrame:
    """Compute adjustments per rep and month to the commission the tiered register paid on `bookings`.

    `register_correction` comes from deduplicating deals and grouping by rep regardless of name and
    manager. `feed_effect` comes from the change from `old_value` to `new_value`. Their sum is the
    `adjustment`, and `paid_commission` plus `adjustment` equals `restated_commission`. Rows where
    both components are zero are dropped.
    """

    def tiered_commission(value_col: str) -> Column:
        return _round_to_cents(F.col(value_col) * tiers.of(value_col))

    paid_commissions = (
        _aggregate_register_bookings(bookings.dropna(subset=["rep_id", "booking_date"]))
        .groupBy("rep_id", F.make_date("yr", "mn", F.lit(1)).alias("booking_month"))
        .agg(
            money_sum_or_zero(tiered_commission("monthly_bookings")).alias(
                "paid_commission"
            )
        )
    )
    old_commission = tiered_commission("old_value")
    new_commission = tiered_commission("new_value")
    return (
        restated_wins.dropna(subset="rep_id")
        .join(paid_commissions, ["rep_id", "booking_month"], "full")
        .fillna(0)
        .select(
            "rep_id",
            "booking_month",
            "old_value",
            "new_value",
            (tiers.of("old_value") != tiers.of("new_value")).alias("tier_changed"),
            "paid_commission",
            money_difference(old_commission, "paid_commission").alias(
                "register_correction"
            ),
            money_difference(new_commission, old_commission).alias("feed_effect"),
            money_difference(new_commission, "paid_commission").alias("adjustment"),
            new_commission.alias("restated_commission"),
        )
        .filter("register_correction != 0 or feed_effect != 0")
    )


def reconcile_three_way(
    bookings: DataFrame, forecasts: DataFrame, quota: DataFrame
) -> DataFrame:
    """Find mismatches between the deal, forecast and commission systems per rep and month.

    `odd_source` names the outlier system when the other two match within tolerance. The three
    tables are unioned and aggregated in one shuffle instead of being joined.
    """

    def select_amounts(
        df: DataFrame, date_col: str, amount_col: str, system: str
    ) -> DataFrame:
        return df.dropna(subset=["rep_id", date_col]).select(
            "rep_id",
            month_start(date_col).alias("month_start"),
            F.col(amount_col).alias(f"in_{system}"),
        )

    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [
            select_amounts(
                bookings.filter(is_won()), "booking_date", "booking_value", "deals"
            ),
            select_amounts(forecasts, "forecast_month", "actual_bookings", "forecast"),
            select_amounts(quota, "quota_month", "actual_bookings", "commission"),
        ],
    )
    amounts = {
        system: coalesce_zero(f"in_{system}")
        for system in ("deals", "forecast", "commission")
    }

    def amounts_match(left: str, right: str) -> Column:
        return F.abs(amounts[left] - amounts[right]) <= policy.VARIANCE_TOLERANCE

    def label_if_outlier(system: str) -> Column:
        left, right = (name for name in amounts if name != system)
        return F.when(
            amounts_match(left, right)
            & ~amounts_match(system, left)
            & ~amounts_match(system, right),
            system,
        )

    spread = money_difference(F.greatest(*amounts.values()), F.least(*amounts.values()))
    return (
        unioned.groupBy(REP_MONTH_KEYS)
        .agg(
            F.sum("in_deals").alias("in_deals"),
            F.max("in_forecast").alias("in_forecast"),
            F.max("in_commission").alias("in_commission"),
        )
        .withColumn("spread", spread)
        .filter(F.col("spread") > policy.VARIANCE_TOLERANCE)
        .withColumn("status", policy.VARIANCE_BANDS.of("spread"))
        .withColumn("odd_source", F.coalesce(*map(label_if_outlier, amounts)))
    )
