"""Per-account reconciliation status, updated incrementally from the two revenue streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.operators.cleansing import split
from revtally.reports.reconciliation import (
    compute_account_statuses,
    union_revenue_entries,
)
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import KeyedTable
from revtally.streaming.runner import run_available_now, quarantine_sink, upsert_sink


def update_account_statuses(
    sponsorships_df: DataFrame, booked_df: DataFrame, outputs: JobOutputs
) -> DataFrame:
    """Update both systems' totals and the status per account, and return the stored rows.

    Uses a union and an aggregation instead of a stream-stream join. State is then one row per
    account rather than every input row, and either side can arrive arbitrarily late.
    """
    entries_df, missing_key_df = split(
        union_revenue_entries(sponsorships_df, booked_df), F.isnotnull("account_id")
    )
    statuses_df = compute_account_statuses(entries_df)
    table = KeyedTable(
        outputs.tables / "reconciliation_status", statuses_df.schema, ["account_id"]
    )
    run_available_now(
        outputs,
        reconciliation_status=upsert_sink(statuses_df, table),
        keyless_revenue=quarantine_sink(
            missing_key_df, outputs, "revenue_without_account"
        ),
    )
    return table.read()
