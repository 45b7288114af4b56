"""Job outputs: reports, stored tables, exception and alert logs, and run metrics."""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from revtally.functions.membership import is_in
from revtally.operators.copies import (
    COPY_COUNT_COLUMN,
    expand_copies,
    subtract_copy_counts,
)
from revtally.storage.folder import Folder, VersionedMetadata
from revtally.storage.scratch import get_shared_folder

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class JobOutputs:
    """A job's output locations and writers. Reuse `out_dir` to resume from the previous run.

    Without `out_dir`, the job starts from scratch in a new folder under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        root = (
            Folder(spark, out_dir)
            if out_dir
            else get_shared_folder(spark) / f"run-{uuid4().hex}"
        )
        self.reports = root / "reports"
        self.editions = root / "editions"
        self.published = root / "published"
        self.tables = root / "tables"
        self.exceptions = root / "exceptions"
        self.alerts = root / "alerts"
        self.figures = root / "figures"
        self.progress = root / "progress"

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV with a header row, replacing the previous version."""
        self._swap_in(name, df.write.format("csv").options(**CSV_OPTIONS))

    def write_routes(self, name: str, df: DataFrame, route_column: str) -> DataFrame:
        """Write the rows as Parquet partitioned by `route_column` and read them back."""
        self._swap_in(name, df.write.format("parquet").partitionBy(route_column))
        return (self.reports / name).read_parquet(df.schema).select(df.columns)

    def _swap_in(self, name: str, writer: DataFrameWriter) -> None:
        """Write to a staging folder first, so a failed write leaves the previous version intact."""
        report_dir = self.reports / name
        run_id = uuid4().hex
        staging_dir = self.editions / name / f"draft-{run_id}"
        writer.save(staging_dir.path)
        if report_dir.exists():
            report_dir.move_to(self.editions / name / f"superseded-{run_id}")
        staging_dir.move_to(report_dir)

    def publish_periods(
        self, name: str, df: DataFrame, period: Column, periods: Collection[date]
    ) -> None:
        """Overwrite the given periods of a CSV report partitioned by period.

        Dynamic partition overwrite stages the files and replaces partitions once all are written.
        A period with no rows is overwritten with a header-only file so stale data does not remain.
        """
        folder = self.published / name
        observation = Observation()
        (
            df.withColumn("period_start", period)
            .filter(is_in("period_start", periods))
            .hint("rebalance", "period_start")
            .observe(observation, F.collect_set("period_start").alias("periods"))
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", **CSV_OPTIONS)
            .partitionBy("period_start")
            .csv(folder.path)
        )
        for empty_period in set(periods).difference(observation.get["periods"]):
            _write_header(folder / f"period_start={empty_period}", df)

    def withdraw_periods(
        self, name: str, df: DataFrame, periods: Collection[date]
    ) -> None:
        """Overwrite each given period, if previously published, with only the header of `df`."""
        for period in periods:
            if (folder := self.published / name / f"period_start={period}").exists():
                _write_header(folder, df)

    def log_exceptions(
        self,
        name: str,
        df: DataFrame,
        key: list[str] | None = None,
        within: Column | None = None,
    ) -> None:
        """Append records that need manual review to an exception log, skipping logged ones.

        With a `key`, which must be unique, rows are deduplicated against the log by key. Without
        one, the log ends up with at least as many copies of each row as `df`, which may supply
        those counts in `COPY_COUNT_COLUMN`. Pass a predicate that all rows satisfy as `within` to
        scan only the matching part of the log.
        """
        _append_new_rows(self.exceptions / name, df, key, within)

    def alert(self, name: str, df: DataFrame) -> None:
        """Append failures that block a report to an alert log, skipping logged ones."""
        _append_new_rows(self.alerts / name, df)

    def record(self, name: str, metrics) -> None:
        """Save this run's metrics as JSON alongside those of earlier runs."""
        VersionedMetadata(self.figures / name, None).save(metrics)


def _write_header(folder: Folder, df: DataFrame) -> None:
    df.limit(0).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder.path)


def _append_new_rows(
    log_dir: Folder,
    df: DataFrame,
    key: list[str] | None = None,
    within: Column | None = None,
) -> None:
    if log_dir.exists():
        logged_df = log_dir.read_parquet(df.drop(COPY_COUNT_COLUMN).schema)
        logged_df = logged_df if within is None else logged_df.filter(within)
        if key:
            df = df.join(logged_df, key, "left_anti").select(df.columns)
        else:
            df = subtract_copy_counts(df, logged_df)
    new_entries_df = expand_copies(df).withColumn(
        "first_seen_at", F.current_timestamp()
    )
    new_entries_df.write.mode("append").parquet(log_dir.path)
