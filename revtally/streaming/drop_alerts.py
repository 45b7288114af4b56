"""Alerts for sharp drops in call volume, raised and cleared as weekly counters arrive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions.sales import has_dropped
from revtally.reports.contacts import REP_WEEK_KEYS
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize
from revtally.storage.tables import KeyedTable
from revtally.streaming.runner import run_available_now, foreach_batch_sink

CALLS_SCHEMA = "rep_id string, week_start_date date, calls bigint"
ALERTS_SCHEMA = f"{CALLS_SCHEMA}, prev_week date, prev_calls bigint"


def update_drop_alerts(activity_df: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Update the weekly call totals and their drop alerts, and return the active alerts.

    An alert depends on the previous reported week, which a streaming aggregation cannot look up, so
    the totals are stored in a table. They are committed last, with the batch id: a batch replayed
    after a restart either recomputes the same alerts or is skipped as already committed.
    """
    calls_table = KeyedTable(
        outputs.tables / "weekly_calls", CALLS_SCHEMA, REP_WEEK_KEYS
    )
    alerts_table = KeyedTable(
        outputs.tables / "activity_drop_alerts", ALERTS_SCHEMA, REP_WEEK_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if calls_table.has_batch(batch_id):
            return
        totals_df = batch_df.groupBy(REP_WEEK_KEYS).agg(
            F.sum("calls_made").alias("calls")
        )
        totals_df = materialize(totals_df, outputs.spark)
        affected_df = materialize(
            _find_affected_weeks(totals_df, calls_table.read(near=totals_df))
        )
        is_active = has_dropped("calls", "prev_calls").eqNullSafe(True)
        alerts_table.upsert(affected_df, delete=~is_active)
        calls_table.upsert(affected_df.filter("changed"), batch_id=batch_id)

    valid_df = activity_df.select(*REP_WEEK_KEYS, "calls_made").dropna()
    run_available_now(
        outputs, activity_drop_alerts=foreach_batch_sink(valid_df, process_batch)
    )
    return alerts_table.read()


def _find_affected_weeks(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the weeks with new calls (flagged `changed`) and the next reported week after each."""
    history_df = stored_df.join(
        incoming_df.select("rep_id").distinct(), "rep_id", "left_semi"
    )
    rep_window = Window.partitionBy("rep_id").orderBy("week_start_date")
    return (
        history_df.withColumn("changed", F.lit(False))
        .unionByName(incoming_df.withColumn("changed", F.lit(True)))
        .groupBy(REP_WEEK_KEYS)
        .agg(F.sum("calls").alias("calls"), F.bool_or("changed").alias("changed"))
        .withColumns(
            {
                "prev_week": F.lag("week_start_date").over(rep_window),
                "prev_calls": F.lag("calls").over(rep_window),
                "prev_changed": F.lag("changed").over(rep_window),
            }
        )
        .filter("changed or prev_changed")
    )
