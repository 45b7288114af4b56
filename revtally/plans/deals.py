"""Jobs for individual deals and their change feed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.policy import DEFAULT_REPORT_DATE
from revtally.reports import contacts, deal_changes, deals, waterfall
from revtally.sources.tables import read_table, read_tables
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize, materialize_with_metrics
from revtally.storage.tables import KeyedTable, PartitionedTable

MERGED_DEALS_SCHEMA = """
    deal_id bigint, account_id string, rep_id string, booking_date date,
    booking_value decimal(18,2), booking_status string, stage string, updated_at timestamp_ntz,
    origin string, update_id bigint, in_extract boolean"""
MERGE_EFFECTS = ("inserted", "updated", "deleted", "stale")
MONTHLY_TOTALS_SCHEMA = (
    "rep_id string, booking_month date, deals bigint, value decimal(28,2)"
)


def stale_open_deals(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Find open deals whose account was last contacted over 30 days ago, or never.

    These should be followed up or written off. `strict` also includes deals with a null status
    and deals whose account has only undated contacts.
    """
    bookings, activity_log = read_tables(
        spark, data_dir, "revenue_bookings", "activity_log"
    )
    return deals.open_deal_health(bookings, activity_log, as_of, strict=strict)


def open_deal_health(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Label the health of every deal whose latest record is not closed, including active deals."""
    bookings, activity_log = read_tables(
        spark, data_dir, "revenue_bookings", "activity_log"
    )
    value_cols = (
        *deal_changes.BOOKING_VALUE_COLUMNS,
        "account_id",
        "stage",
        "created_date",
    )
    latest_deals = materialize(deal_changes.get_latest_deals(bookings, value_cols))
    return deals.open_deal_health(
        latest_deals, activity_log, as_of, exceptions_only=False, strict=True
    )


def open_book_waterfall(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    weeks: int = 100,
) -> DataFrame:
    """Break down weekly changes in open pipeline value: entered, repriced, won, lost and removed.

    This shows whether the pipeline is shrinking through wins or through losses and deletions.
    History is reconstructed from the extract's dates and the change feed.
    """
    current_week_start = as_of - timedelta(days=as_of.weekday())
    week_range = current_week_start - timedelta(
        weeks=weeks
    ), current_week_start - timedelta(weeks=1)
    tables = read_tables(spark, data_dir, "revenue_bookings", "deal_updates")
    return waterfall.build_pipeline_waterfall(*tables, *week_range)


def open_deal_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    months: int = 23,
) -> DataFrame:
    """Build historical month-end snapshots of open deals by region, with their value and age.

    The extract holds only current state, so history is reconstructed from creation and close dates.
    """
    return deals.build_month_end_snapshots(
        read_table(spark, data_dir, "revenue_bookings"), as_of, months
    )


def deal_touch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contacts with each closed deal's account between its creation and close.

    Group the result by status to compare the effort spent on won and lost deals.
    """
    return contacts.count_deal_touches(
        *read_tables(spark, data_dir, "revenue_bookings", "activity_log")
    )


def deal_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deals whose value is an outlier for their product.

    This detects mistyped amounts without fixed thresholds. The bounds are based on medians, so the
    outliers themselves do not skew them.
    """
    return deals.find_deal_value_outliers(
        read_table(spark, data_dir, "revenue_bookings")
    )


def quarter_outlook_by_manager(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Project each team's quarter as wins to date plus open deals weighted by historical win rates.

    This is a cross-check on the managers' own forecasts. Open deals over 90 days old are excluded.
    """
    return deals.compute_quarter_outlook(
        read_table(spark, data_dir, "revenue_bookings"), as_of
    )


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closed-deal funnel by product, counting deals that reach and pass each stage.

    The stage with the lowest conversion or the most lost value is the best target for coaching.
    Deals are deduplicated to their latest record.
    """
    bookings = read_table(spark, data_dir, "revenue_bookings")
    value_cols = (*deal_changes.BOOKING_VALUE_COLUMNS, "product_type", "stage")
    return deals.compute_stage_funnel(
        deal_changes.get_latest_deals(bookings, value_cols)
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency of each stage transition and the time spent in the prior stage.

    This shows where deals stall or regress. Updates that do not change the stage are ignored.
    """
    return deal_changes.summarize_stage_transitions(
        read_table(spark, data_dir, "deal_updates")
    )


def merge_deal_updates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the deals table, which is seeded from the bookings extract.

    Deleted deals are kept as tombstones so that an older, late-arriving change cannot restore
    them in a later run. Inserted, updated, deleted and stale counts are recorded as metrics.
    """
    bookings, updates = read_tables(spark, data_dir, "revenue_bookings", "deal_updates")
    outputs = JobOutputs(spark, out_dir)
    table = KeyedTable(outputs.tables / "deals", MERGED_DEALS_SCHEMA, ["deal_id"])
    if not table.exists():
        initial_metadata = {
            "origin": F.lit("kept"),
            "update_id": F.lit(None),
            "in_extract": F.lit(True),
        }
        table.overwrite(
            deal_changes.get_latest_deals(bookings).withColumns(initial_metadata)
        )
    effect = F.col("effect")
    changes, effect_counts = materialize_with_metrics(
        deal_changes.with_change_effect(
            deal_changes.get_latest_changes(updates), table.read()
        ),
        **{name: F.count_if(effect == name) for name in MERGE_EFFECTS},
    )
    changes_to_apply = changes.filter(effect != "stale")
    table.upsert(
        changes_to_apply.withColumnsRenamed(
            {"changed_at": "updated_at", "effect": "origin"}
        )
    )
    outputs.record("merge_deal_updates", effect_counts)
    return (
        table.read()
        .filter(F.col("origin") != "deleted")
        .drop("update_id", "in_extract")
    )


def restate_changed_months(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored monthly totals and return the rep-months restated by the change feed.

    The totals are seeded from the extract. Only month partitions that differ are overwritten.
    """
    bookings, updates = read_tables(spark, data_dir, "revenue_bookings", "deal_updates")
    monthly_wins = materialize(deal_changes.restate_monthly_wins(bookings, updates))
    table_path = JobOutputs(spark, out_dir).tables / "monthly_bookings"
    table = PartitionedTable(table_path, MONTHLY_TOTALS_SCHEMA, "booking_month")
    old_totals, new_totals = (
        monthly_wins.filter(F.col(f"{prefix}_deals") > 0)
        .select("rep_id", "booking_month", f"{prefix}_deals", f"{prefix}_value")
        .toDF(*table.schema.names)
        for prefix in ("old", "new")
    )
    if not table.exists():
        table.replace(old_totals)
    table.replace(new_totals, table.partitions_differing_from(new_totals))
    return monthly_wins.filter(deal_changes.is_restated())
