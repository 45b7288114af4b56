"""File-source streaming jobs. Rerunning with the same `out_dir` resumes from the checkpoint.

`files_per_batch` limits the micro-batch size; by default all new files go into a single batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtally.policy import DEFAULT_REPORT_DATE
from revtally.reports import deliveries
from revtally.sources.exports import Exports
from revtally.sources.loading import get_file_counts
from revtally.sources.tables import read_table, stream_table
from revtally.storage.outputs import JobOutputs
from revtally.streaming import attainment, contacts, drop_alerts, drops, reconciliation


def stream_ingest_drops(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest newly delivered lines exactly once, with redelivered files replacing earlier ones.

    Returns the counts and a control total of the loaded data, per source and period.
    """
    exports = Exports(
        read_table(spark, data_dir, "export_files"),
        stream_table(spark, data_dir, "export_lines", files_per_batch),
    )
    tables = drops.load_sources_incrementally(exports, JobOutputs(spark, out_dir))
    return deliveries.with_file_counts(
        exports.deliveries, get_file_counts(tables)
    ).select(
        "source_name",
        "period_start",
        "file_id",
        "valid_records",
        "test_or_deleted",
        "malformed_lines",
        "amount_total",
    )


def stream_weekly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update weekly contact counters per rep, handling duplicate and late-arriving events."""
    activity_log = stream_table(spark, data_dir, "activity_log", files_per_batch)
    return contacts.update_weekly_counters(activity_log, JobOutputs(spark, out_dir))


def stream_account_staleness(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_REPORT_DATE,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each account's last contact and classify its staleness as of the report date."""
    activity_log = stream_table(spark, data_dir, "activity_log", files_per_batch)
    last_contacts = contacts.update_last_contacts(
        activity_log, JobOutputs(spark, out_dir)
    )
    return contacts.with_staleness(last_contacts, as_of)


def stream_quota_attainment(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update quota attainment, retracting deals that are reopened, moved or deleted."""
    deal_updates = stream_table(spark, data_dir, "deal_updates", files_per_batch)
    quota = read_table(spark, data_dir, "commission_quota")
    return attainment.update_attainment(deal_updates, quota, JobOutputs(spark, out_dir))


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each account's reconciliation status as rows arrive from both revenue systems.

    An account missing from one system clears automatically once its rows arrive, however late.
    """
    return reconciliation.update_account_statuses(
        stream_table(spark, data_dir, "sponsorship_export", files_per_batch),
        stream_table(spark, data_dir, "booked_accounts", files_per_batch),
        JobOutputs(spark, out_dir),
    )


def stream_activity_drop_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Raise and retract alerts for sharp drops in calls as weekly counters arrive.

    A late or supplementary row updates the alerts for its own week and the next reported week.
    """
    activity = stream_table(spark, data_dir, "rep_activity", files_per_batch)
    return drop_alerts.update_drop_alerts(activity, JobOutputs(spark, out_dir))
