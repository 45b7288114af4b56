"""Pipeline waterfall: a breakdown of week-over-week changes in the value of open deals."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_difference,
    money_sum_or_zero,
    coalesce_zero,
)
from revtally.functions.periods import week_start
from revtally.functions.sales import is_closed, is_lost, is_won
from revtally.operators.joins import lookup_join
from revtally.reports.deal_changes import get_latest_deals
from revtally.storage.scratch import materialize

INFLOWS = ("entered", "repriced")
OUTFLOWS = ("won", "lost", "removed")


def build_pipeline_waterfall(
    bookings: DataFrame, updates: DataFrame, first_week: date, last_week: date
) -> DataFrame:
    """Return the opening value, movements and closing value of open deals per Monday-based week.

    Only end-of-week states are compared. Versions are deduplicated to one per deal and week before
    sorting, so every window partition is bounded by the number of weeks. Deals are not exploded
    into the weeks in which they did not change.
    """
    baseline_week = F.lit(first_week - timedelta(weeks=1))
    deal_window = Window.partitionBy("deal_id").orderBy("week_start")
    weekly_states = (
        _build_deal_versions(bookings, updates)
        .filter(F.col("week_start") <= F.lit(last_week))
        .groupBy("deal_id", F.greatest("week_start", baseline_week).alias("week_start"))
        .agg(F.max("version").alias("version"))
        .withColumn("now", F.max("version").over(deal_window))
        .withColumn("before", F.lag("now").over(deal_window))
    )
    current, previous = F.col("now"), F.col("before")
    is_open = current.state == "open"
    was_open = previous.state.eqNullSafe("open")
    movements = {
        "entered": F.when(is_open & ~was_open, current.value),
        "repriced": F.when(is_open & was_open, current.value - previous.value),
    } | {
        state: F.when(was_open & (current.state == state), previous.value)
        for state in OUTFLOWS
    }

    week_starts = F.sequence(
        F.lit(first_week), F.lit(last_week), F.expr("interval 7 days")
    )
    calendar = bookings.sparkSession.range(1).select(
        F.explode(week_starts).alias("week_start")
    )
    inflow, outflow = (
        sum(F.col(f"{name}_value") for name in names) for names in (INFLOWS, OUTFLOWS)
    )
    closing_value = (
        F.sum(inflow - outflow)
        .over(Window.orderBy("week_start"))
        .cast(MONEY_TOTAL_TYPE)
    )
    return (
        weekly_states.unionByName(calendar, allowMissingColumns=True)
        .groupBy("week_start")
        .agg(
            *[
                money_sum_or_zero(value).alias(f"{name}_value")
                for name, value in movements.items()
            ]
        )
        .withColumn("closing_value", closing_value)
        .filter(F.col("week_start") > baseline_week)
        .select(
            "week_start",
            money_difference("closing_value", inflow - outflow).alias("opening_value"),
            *[f"{name}_value" for name in (*movements, "closing")],
        )
    )


def _build_deal_versions(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each deal's versions with the week in which they take effect.

    A deal's current version is the greatest `version` struct that has taken effect so far.
    """
    value_cols = ("booking_date", "booking_value", "booking_status", "created_date")
    snapshot = materialize(get_latest_deals(bookings, value_cols))
    state = F.when(is_won(), "won").when(is_lost(), "lost").when(~is_closed(), "open")
    null_change = F.lit(None).cast("struct<changed_at timestamp_ntz, update_id bigint>")

    def build_version(precedence: int, change: Column, state: Column) -> Column:
        return F.struct(
            F.lit(precedence).alias("precedence"),
            change.alias("change"),
            F.coalesce(state, F.lit("removed")).alias("state"),
            coalesce_zero("booking_value").alias("value"),
        )

    def build_dated_version(
        effective_date: Column, precedence: int, state: Column
    ) -> Column:
        effective_week = week_start(effective_date).alias("week_start")
        return F.struct(
            effective_week,
            build_version(precedence, null_change, state).alias("version"),
        )

    initial_version = build_dated_version(F.col("created_date"), 0, F.lit("open"))
    snapshot_version = build_dated_version(
        F.coalesce("booking_date", "created_date"), 1, state
    )
    update_version = build_version(
        2, F.struct("changed_at", "update_id"), F.when(~F.col("is_delete"), state)
    )
    updates_by_week = updates.groupBy(
        "deal_id", week_start(F.to_date("changed_at")).alias("week_start")
    )
    latest_updates = updates_by_week.agg(F.max(update_version).alias("version"))
    return (
        lookup_join(
            latest_updates, snapshot.select("deal_id", "updated_at"), ["deal_id"]
        )
        .filter("updated_at is null or version.change.changed_at > updated_at")
        .drop("updated_at")
        .union(
            snapshot.select(
                "deal_id", F.inline(F.array(initial_version, snapshot_version))
            )
        )
    )
