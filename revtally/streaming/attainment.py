"""Streaming quota attainment computed from the deal change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import coalesce_zero, percent
from revtally.reports import deal_changes
from revtally.reports.quota import REP_MONTH_KEYS, get_monthly_quotas
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize
from revtally.storage.tables import KeyedTable
from revtally.streaming.runner import run_available_now, foreach_batch_sink

DEALS_SCHEMA = """
    deal_id bigint, version struct<changed_at timestamp_ntz, update_id bigint>,
    booking struct<
        rep_id string, booking_date date, booking_value decimal(18,2), booking_status string>"""
ATTAINMENT_SCHEMA = """
    rep_id string, month_start date, won_deals bigint, won_value decimal(28,2),
    quota decimal(18,2), attainment_pct double, attainment_band string"""


def update_attainment(
    updates_df: DataFrame, quota_df: DataFrame, outputs: JobOutputs
) -> DataFrame:
    """Update won deals and quota attainment per rep and month, and return the stored rows.

    Each change retracts the deal's previous contribution and adds its new one. A streaming
    aggregation cannot do this, so each deal's latest state is stored as well. The totals are
    committed first, with the batch id, to make replays idempotent: a batch replayed after a restart
    either sees the previous deal state or is already recorded in the totals.
    """
    deals_table = KeyedTable(outputs.tables / "feed_deals", DEALS_SCHEMA, ["deal_id"])
    attainment_table = KeyedTable(
        outputs.tables / "quota_attainment", ATTAINMENT_SCHEMA, REP_MONTH_KEYS
    )
    monthly_quotas_df = materialize(get_monthly_quotas(quota_df))
    if attainment_table.exists():
        _apply_revised_quotas(attainment_table, monthly_quotas_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = deal_changes.get_latest_changes(
            batch_df, deal_changes.BOOKING_VALUE_COLUMNS
        )
        latest_df = materialize(latest_df, outputs.spark)
        changes_df = materialize(
            _filter_newer_changes(latest_df, deals_table.read(near=latest_df))
        )
        if not attainment_table.has_batch(batch_id):
            reps_df = changes_df.select(
                F.explode(F.array("old.rep_id", "new.rep_id")).alias("rep_id")
            )
            totals_df = _with_quota_attainment(
                _apply_win_deltas(
                    changes_df, attainment_table.read(near=reps_df.dropna())
                ),
                monthly_quotas_df,
            )
            attainment_table.upsert(
                totals_df, delete=F.col("won_deals") == 0, batch_id=batch_id
            )
        deals_table.upsert(
            changes_df.withColumnRenamed("new", "booking"), batch_id=batch_id
        )

    run_available_now(
        outputs, quota_attainment=foreach_batch_sink(updates_df, process_batch)
    )
    return attainment_table.read()


def _with_quota_attainment(wins_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    return (
        wins_df.join(quotas_df, REP_MONTH_KEYS, "left")
        .withColumn("attainment_pct", percent("won_value", "quota"))
        .withColumn("attainment_band", policy.ATTAINMENT_BANDS.of("attainment_pct"))
    )


def _apply_revised_quotas(attainment_table: KeyedTable, quotas_df: DataFrame) -> None:
    """Recompute attainment for stored rows whose quota has changed since they were written."""
    current_df = _with_quota_attainment(
        attainment_table.read().withColumnRenamed("quota", "stored_quota"), quotas_df
    )
    revised_df = materialize(
        current_df.filter(~F.col("quota").eqNullSafe(F.col("stored_quota")))
    )
    if not revised_df.isEmpty():
        attainment_table.upsert(revised_df)


def _filter_newer_changes(latest_df: DataFrame, deals_df: DataFrame) -> DataFrame:
    """Return changes newer than the stored deal version, with the `old` and `new` deal state."""
    stored_df = deals_df.join(latest_df, "deal_id", "left_semi").toDF(
        "deal_id", "stored_version", "old"
    )
    return (
        latest_df.select(
            "deal_id",
            F.struct("changed_at", "update_id").alias("version"),
            deal_changes.booking_after_change().alias("new"),
        )
        .join(stored_df, "deal_id", "left")
        .filter(
            F.isnull("stored_version") | (F.col("version") > F.col("stored_version"))
        )
    )


def _apply_win_deltas(changes_df: DataFrame, wins_df: DataFrame) -> DataFrame:
    """Add the net deltas from the changes to the stored wins of each affected rep and month."""
    deltas_df = (
        deal_changes.aggregate_wins_before_and_after(changes_df)
        .filter(F.isnotnull("rep_id") & deal_changes.is_restated())
        .withColumnRenamed("booking_month", "month_start")
    )
    return deltas_df.join(
        wins_df.join(deltas_df, REP_MONTH_KEYS, "left_semi"), REP_MONTH_KEYS, "left"
    ).select(
        *REP_MONTH_KEYS,
        (coalesce_zero("won_deals") + F.col("new_deals") - F.col("old_deals")).alias(
            "won_deals"
        ),
        (coalesce_zero("won_value") + F.col("value_change")).alias("won_value"),
    )
