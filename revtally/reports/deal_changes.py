"""Reports on the deal change feed (CDC). Changes are ordered by event time, not arrival time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import money_difference, money_sum_or_zero, ratio
from revtally.functions.periods import month_start
from revtally.operators.ranking import compute_median_bounds, with_group_total
from revtally.operators.sequences import SkewAwareWindow
from revtally.operators.versions import get_max_row_per_key
from revtally.storage.scratch import materialize

DEAL_VALUE_COLUMNS = (
    "account_id",
    "rep_id",
    "booking_date",
    "booking_value",
    "booking_status",
    "stage",
)
BOOKING_VALUE_COLUMNS = ("rep_id", "booking_date", "booking_value", "booking_status")
SECONDS_PER_DAY = 86_400


def get_latest_deals(
    bookings: DataFrame, value_columns: tuple[str, ...] = DEAL_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest record for each deal in the extract."""
    versions = bookings.select("deal_id", *value_columns, "updated_at")
    return get_max_row_per_key(versions, ["deal_id"], ["updated_at"])


def get_latest_changes(
    updates: DataFrame, value_columns: tuple[str, ...] = DEAL_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest change per deal. Each change is a full row, so it supersedes earlier ones."""
    changes = updates.select(
        "deal_id", "changed_at", "update_id", "is_delete", *value_columns
    )
    return get_max_row_per_key(changes, ["deal_id"], ["changed_at", "update_id"])


def with_change_effect(changes: DataFrame, stored_deals: DataFrame) -> DataFrame:
    """Add each change's `effect` on the stored deals: 'inserted', 'updated', 'deleted' or 'stale'.

    A change applies if it is newer than the stored record. On equal timestamps, the extract takes
    precedence over any change, and ties between changes go to the higher `update_id`.
    """
    matched_deals = stored_deals.join(changes, "deal_id", "left_semi").select(
        "deal_id",
        "updated_at",
        "in_extract",
        F.col("update_id").alias("stored_update_id"),
    )
    changed_at = F.col("changed_at")
    updated_at = F.col("updated_at")
    should_apply = (
        updated_at.isNull()
        | (changed_at > updated_at)
        | (
            (changed_at == updated_at)
            & (F.col("update_id") > F.col("stored_update_id"))
        )
    )
    effect = (
        F.when(F.col("is_delete"), "deleted")
        .when(F.col("in_extract"), "updated")
        .otherwise("inserted")
    )
    return changes.join(matched_deals, "deal_id", "left").select(
        *changes.columns,
        F.coalesce("in_extract", F.lit(False)).alias("in_extract"),
        F.when(should_apply, effect).otherwise("stale").alias("effect"),
    )


def aggregate_wins_before_and_after(deals: DataFrame) -> DataFrame:
    """Aggregate won deal count and value per rep and month for the `old` and `new` struct columns."""
    state = F.col("state")
    is_new = F.col("position") == 1
    value = state.booking_value
    month = month_start(state.booking_date)
    return (
        deals.select(F.posexplode(F.array("old", "new")).alias("position", "state"))
        .filter(
            (state.booking_status == policy.CLOSED_WON) & state.booking_date.isNotNull()
        )
        .groupBy(state.rep_id.alias("rep_id"), month.alias("booking_month"))
        .agg(
            F.count_if(~is_new).alias("old_deals"),
            F.count_if(is_new).alias("new_deals"),
            money_sum_or_zero(F.when(~is_new, value)).alias("old_value"),
            money_sum_or_zero(F.when(is_new, value)).alias("new_value"),
        )
        .withColumn("value_change", money_difference("new_value", "old_value"))
    )


def booking_after_change() -> Column:
    """Return a change's after-image as a struct of booking values, or null for a delete."""
    return F.when(~F.col("is_delete"), F.struct(*BOOKING_VALUE_COLUMNS))


def restate_monthly_wins(bookings: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate wins per rep and month before and after applying the change feed to the extract."""
    extract = get_latest_deals(bookings, BOOKING_VALUE_COLUMNS).select(
        "deal_id", "updated_at", F.struct(*BOOKING_VALUE_COLUMNS).alias("old")
    )
    changes = get_latest_changes(updates, BOOKING_VALUE_COLUMNS).select(
        "deal_id", "changed_at", booking_after_change().alias("changed")
    )
    is_extract_current = F.isnull("changed_at") | (
        F.col("updated_at") >= F.col("changed_at")
    )
    new_state = F.when(is_extract_current, F.col("old")).otherwise(F.col("changed"))
    deals = extract.join(changes, "deal_id", "full").withColumn("new", new_state)
    return aggregate_wins_before_and_after(deals)


def is_restated() -> Column:
    """Return a predicate for rows whose won deal count or value differs between old and new."""
    return (F.col("old_deals") != F.col("new_deals")) | (F.col("value_change") != 0)


def extract_stage_transitions(updates: DataFrame) -> DataFrame:
    """Return one row per deal stage transition, with the `seconds` spent in the previous stage."""
    stage_updates = updates.filter(~F.col("is_delete") & F.isnotnull("stage"))
    deal_window = SkewAwareWindow(
        stage_updates, ["deal_id"], ["changed_at", "update_id"]
    )
    deduplicated = deal_window.gather(
        stage_updates.select("deal_id", "changed_at", "update_id", "stage")
    ).distinct()
    stage_entries = deal_window.with_previous(deduplicated, from_stage="stage").filter(
        ~F.col("stage").eqNullSafe(F.col("from_stage"))
    )
    return (
        deal_window.with_previous(stage_entries, entered_at="changed_at")
        .dropna(subset="from_stage")
        .select(
            "deal_id",
            "from_stage",
            F.col("stage").alias("to_stage"),
            (F.col("changed_at") - F.col("entered_at"))
            .cast("decimal(18,6)")
            .alias("seconds"),
        )
    )


def summarize_stage_transitions(updates: DataFrame) -> DataFrame:
    """Compute the transition count and the mean and median duration in days per pair of stages."""
    transition_keys = ["from_stage", "to_stage"]
    transitions = materialize(extract_stage_transitions(updates))
    transition_totals = transitions.groupBy(transition_keys).agg(
        F.count("*").alias("moves"),
        F.count_distinct("deal_id").alias("deals"),
        F.sum("seconds").alias("seconds"),
    )
    median_bounds = compute_median_bounds(
        transitions.groupBy(*transition_keys, "seconds").count(),
        "seconds",
        transition_keys,
    )
    median_bounds_sum = F.col("lower_middle") + F.col("upper_middle")
    return (
        with_group_total(transition_totals, "moves", ["from_stage"], "moves_out")
        .join(median_bounds, transition_keys)
        .select(
            *transition_keys,
            "moves",
            "deals",
            ratio("seconds", F.col("moves") * SECONDS_PER_DAY).alias("avg_days"),
            ratio(median_bounds_sum, F.lit(2 * SECONDS_PER_DAY)).alias("median_days"),
            ratio("moves", "moves_out").alias("share"),
        )
    )
