"""Weekly counters per rep and the last contact per account, computed from the contact stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.periods import week_start
from revtally.operators.cleansing import split
from revtally.operators.joins import salted_lookup_join
from revtally.reports.contacts import REP_WEEK_KEYS, aggregate_weekly_contacts
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import KeyedTable, PartitionedTable
from revtally.streaming.runner import (
    run_available_now,
    foreach_batch_sink,
    quarantine_sink,
    upsert_sink,
)

RECEIVED_CONTACTS_SCHEMA = """
    rep_id string, week_start_date date, activity_id bigint, account_id string,
    activity_type string"""
COUNTERS_SCHEMA = """
    rep_id string, week_start_date date, activities bigint, calls bigint, meetings bigint,
    proposals bigint, accounts bigint"""


def update_weekly_counters(contacts_df: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Count deduplicated contacts per rep and activity week, and return the stored counters.

    Duplicates can arrive arbitrarily late, so every id must be retained. That is too much for a
    state store, so contacts are stored as Parquet partitioned by week instead. Each micro-batch
    recomputes only the rep weeks it affects, which also makes replays idempotent.
    """
    contacts_table = PartitionedTable(
        outputs.tables / "contacts", RECEIVED_CONTACTS_SCHEMA, "week_start_date"
    )
    counters_table = KeyedTable(
        outputs.tables / "weekly_contacts", COUNTERS_SCHEMA, REP_WEEK_KEYS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if contacts_table.has_batch(batch_id):
            return
        staged = contacts_table.stage(batch_df.sortWithinPartitions("week_start_date"))
        combined_df = staged.rows
        if contacts_table.exists():
            affected_keys_df = staged.rows.select(REP_WEEK_KEYS).distinct()
            existing_df = contacts_table.read(staged.partitions)
            combined_df = combined_df.union(
                salted_lookup_join(
                    existing_df, affected_keys_df, REP_WEEK_KEYS, "left_semi"
                )
            )
        counters_table.upsert(aggregate_weekly_contacts(combined_df))
        contacts_table.publish(staged, batch_id=batch_id)
        contacts_table.compact()

    valid_df, invalid_df = split(
        contacts_df, F.isnotnull("rep_id") & F.isnotnull("activity_date")
    )
    with_week_df = valid_df.withColumn("week_start_date", week_start("activity_date"))
    run_available_now(
        outputs,
        weekly_contacts=foreach_batch_sink(
            with_week_df.select(contacts_table.schema.names), process_batch
        ),
        unusable_contacts=quarantine_sink(
            invalid_df, outputs, "contacts_without_rep_or_date"
        ),
    )
    return counters_table.read()


def update_last_contacts(contacts_df: DataFrame, outputs: JobOutputs) -> DataFrame:
    """Update each account's first and last contact, and return the stored rows.

    Min and max are unaffected by duplicates and arrival order, so no deduplication is needed.
    """
    latest_contact = F.max(
        F.struct("activity_date", "activity_id", "activity_type", "rep_id")
    )
    accounts_df = (
        contacts_df.dropna(subset=["account_id", "activity_date"])
        .groupBy("account_id")
        .agg(
            F.min("activity_date").alias("first_activity_date"),
            latest_contact.activity_date.alias("last_activity_date"),
            latest_contact.activity_type.alias("last_activity_type"),
            latest_contact.rep_id.alias("last_rep_id"),
        )
    )
    table = KeyedTable(
        outputs.tables / "last_contacts", accounts_df.schema, ["account_id"]
    )
    run_available_now(outputs, last_contacts=upsert_sink(accounts_df, table))
    return table.read()


def with_staleness(last_contacts_df: DataFrame, as_of: date) -> DataFrame:
    """Add each account's `health`, computed at read time because it changes without new events."""
    return last_contacts_df.withColumn(
        "days_since_activity", F.datediff(F.lit(as_of), "last_activity_date")
    ).withColumn("health", policy.STALENESS_BANDS.of("days_since_activity"))
