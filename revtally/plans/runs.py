"""Weekly (Monday) and month-start entry points: load, validate, then publish or hold each period.

A run can be interrupted at any point and safely restarted. Unchanged files are not reread, and a
period is only rewritten if a file it depends on has changed. If a bad redelivered file puts an
already published period on hold, that period's rows are withdrawn.
"""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.functions.membership import is_in
from revtally.plans import recurring
from revtally.plans.recurring import MONTHLY_REPORTS, WEEKLY_REPORTS, Report
from revtally.reports import deliveries
from revtally.session import run_concurrently
from revtally.sources import layouts
from revtally.sources.exports import Exports
from revtally.sources.loading import get_file_counts, load_sources
from revtally.storage.folder import VersionedMetadata
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize_with_metrics

WEEKLY_SOURCES = (layouts.REP_ACTIVITY, layouts.SPONSORSHIP_EXPORT)

log = logging.getLogger(__name__)


class _ReportRun:
    """A run over the given periods (default: all listed), with the reports' sources loaded."""

    def __init__(
        self,
        exports: Exports,
        outputs: JobOutputs,
        reports: Collection[Report],
        periods: Collection[date],
        minimum_lines: int,
    ):
        sources = {
            source.name: source for report in reports for source in report.sources
        }
        self.outputs = outputs
        self.loaded = load_sources(exports, outputs, *sources.values())
        file_counts = get_file_counts(self.loaded)
        checked_deliveries = deliveries.with_completeness(
            exports.deliveries, file_counts, minimum_lines
        )
        if periods:
            checked_deliveries = checked_deliveries.filter(
                is_in("period_start", periods)
            )
        self._checked, metrics = materialize_with_metrics(
            checked_deliveries, periods=F.collect_set("period_start")
        )
        if missing_periods := set(periods).difference(metrics["periods"]):
            raise ValueError(
                f"no file is listed for a period that starts on {min(missing_periods)}"
            )

    def decide(self, name: str, sources: Collection[layouts.Layout]) -> DataFrame:
        """Return each period's publication status for these sources, alerting on held periods."""
        outcomes = deliveries.compute_publication_status(self._checked, sources)
        self.outputs.alert(
            f"held_periods/{name}", outcomes.filter(F.col("outcome") == "held")
        )
        return outcomes

    def publish(self, report: Report, outcomes: DataFrame) -> None:
        """Write stale periods that passed validation, and withdraw those that are now held.

        These periods are removed from the checkpoint before their output files change and added
        back afterwards, so an interrupted run reprocesses them on restart.
        """
        checkpoint = VersionedMetadata(
            self.outputs.progress / "published" / report.name, {}
        )
        pending = {
            period: state
            for period, outcome in outcomes.select("period_start", "outcome").collect()
            if (
                state := {
                    "outcome": outcome,
                    "edition": report.edition(self.loaded, period),
                }
            )
            != checkpoint.content.get(str(period))
        }
        held = {
            period for period, state in pending.items() if state["outcome"] == "held"
        }
        if pending:
            updates = {str(period): state for period, state in pending.items()}
            checkpoint.save(
                {
                    start: entry
                    for start, entry in checkpoint.content.items()
                    if start not in updates
                }
            )
            self._write(report, pending.keys() - held, held)
            checkpoint.save(checkpoint.content | updates)
        log.info(
            "%s: %d periods written, %d held",
            report.name,
            len(pending) - len(held),
            len(held),
        )

    def log_findings(self, report: Report) -> None:
        """Build a report only to log its exceptions, skipping it if its files are unchanged."""
        checkpoint = VersionedMetadata(
            self.outputs.progress / "logged" / report.name, None
        )
        if (fingerprint := report.edition(self.loaded, date.max)) != checkpoint.content:
            report.build(self.outputs, self.loaded)
            checkpoint.save(fingerprint)

    def _write(
        self, report: Report, publishable_periods: set[date], held_periods: set[date]
    ) -> None:
        report_df = report.build(
            self.outputs, self.loaded, publishable_periods | held_periods
        )
        undated_rows = report_df.filter(report.period().isNull())
        self.outputs.withdraw_periods(report.name, report_df, held_periods)
        run_concurrently(
            self.outputs.spark,
            partial(
                self.outputs.publish_periods,
                report.name,
                report_df,
                report.period(),
                publishable_periods,
            ),
            partial(
                self.outputs.log_exceptions,
                f"rows_without_period/{report.name}",
                undated_rows,
            ),
        )


def weekly_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    minimum_lines: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish both weekly reports for each week whose two files arrived on time and complete.

    Other weeks are held with an alert, so that leadership never mistakes a truncated file for a bad
    week. Invalid lines and revenue variances are logged as exceptions and do not block publication.
    Returns the outcome of each week.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    run = _ReportRun(
        exports,
        outputs,
        (*WEEKLY_REPORTS, recurring.REVENUE_VIEW),
        periods,
        minimum_lines,
    )
    outcomes = run.decide("weekly_reports", WEEKLY_SOURCES)
    run_concurrently(
        spark,
        partial(run.log_findings, recurring.REVENUE_VIEW),
        *[partial(run.publish, report, outcomes) for report in WEEKLY_REPORTS],
    )
    return outcomes


def monthly_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    minimum_lines: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish each monthly report for each month whose file arrived on time and complete.

    Other months are held with an alert, for that report only: a late forecast does not delay the
    commissions. Returns the outcome of each report and month.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    run = _ReportRun(exports, outputs, MONTHLY_REPORTS, periods, minimum_lines)

    def publish_or_hold(report: Report) -> DataFrame:
        outcomes = run.decide(report.name, report.sources)
        run.publish(report, outcomes)
        return outcomes.select(
            F.lit(report.name).alias("report"),
            "period_start",
            (F.col("late_sources") > 0).alias("late"),
            (F.col("short_sources") > 0).alias("short"),
            "outcome",
            "valid_records",
            "exception_lines",
        )

    results = run_concurrently(
        spark, *[partial(publish_or_hold, report) for report in MONTHLY_REPORTS]
    )
    return reduce(DataFrame.union, results)
