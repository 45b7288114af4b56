"""Jobs that build the individual recurring reports from the delivered CSV files.

Each step is audited to account for every row of the previous step. Excluded and suspect rows are
written to the exception log.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial, reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.membership import is_in
from revtally.functions.sales import is_won
from revtally.operators.checks import compare_stage_counts, count_stage_rows, outside
from revtally.operators.cleansing import split
from revtally.operators.versions import get_max_row_per_key
from revtally.reports import activity, commission, forecast, formulas, quota, recurring
from revtally.session import run_concurrently
from revtally.sources import layouts, parsing
from revtally.sources.exports import Exports
from revtally.sources.loading import SourceTable, load_sources
from revtally.storage.audit import RowAudit
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize


def _all_time_start(period: date) -> date:
    return date.min


def _year_start(period: date) -> date:
    return date(period.year, 1, 1)


def _period_start(period: date) -> date:
    return period


@dataclass(frozen=True)
class Report:
    """Definition of a recurring report.

    `steps` takes the job outputs, a row audit and the records of each source. The audit tracks the
    first source, which also determines whether the report is weekly or monthly. `date_column`
    assigns each row to its period. Deltas and running totals also depend on earlier records:
    `looks_back_to` returns the start of a period's lookback window, and `undated_first` treats
    records with a null date as earlier than all others.
    """

    name: str
    sources: tuple[layouts.Layout, ...]
    steps: Callable[..., DataFrame]
    date_column: str | None = None
    looks_back_to: Callable[[date], date] = _all_time_start
    undated_first: bool = False

    def period(self) -> Column:
        """Return the first day of each row's week or month."""
        return F.trunc(self.date_column, self.sources[0].period)

    def edition(self, loaded_tables: list[SourceTable], period: date) -> str:
        """Return a fingerprint of the loaded file versions that the period's rows depend on."""
        file_versions = []
        for table in self._tables(loaded_tables):
            date_range = (self.looks_back_to(period), period)
            first, last = (
                table.layout.period_of(day).isoformat() for day in date_range
            )
            for file_id, file_info in sorted(table.files().items()):
                overlaps_range = any(
                    first <= start <= last for start in file_info["periods"]
                )
                if overlaps_range or (self.undated_first and file_info["undated"]):
                    file_versions.append((file_id, file_info["edition"]))
        return sha256(repr(file_versions).encode()).hexdigest()[:16]

    def build(
        self,
        outputs: JobOutputs,
        loaded_tables: list[SourceTable],
        periods: Collection[date] = (),
    ) -> DataFrame:
        """Build the report. If `periods` is given, only their rows are guaranteed to be correct."""
        primary_table, *other_tables = self._tables(loaded_tables)
        records = primary_table.records()
        record_count = primary_table.total("valid_records")
        if periods and (lookback_start := self.looks_back_to(min(periods))) > date.min:
            record_date = F.col(primary_table.layout.dated_by)
            records = records.filter(
                (record_date >= F.lit(lookback_start)) | record_date.isNull()
            )
            record_count = records.count()
        with RowAudit(outputs, self.name, record_count) as audit:
            return self.steps(
                outputs, audit, records, *[table.records() for table in other_tables]
            )

    def _tables(self, loaded_tables: list[SourceTable]) -> list[SourceTable]:
        tables_by_name = {table.layout.name: table for table in loaded_tables}
        return [tables_by_name[source.name] for source in self.sources]

    def write(
        self, spark: SparkSession, data_dir: str, out_dir: str | None
    ) -> DataFrame:
        """Load the sources incrementally, build the report and overwrite its previous output."""
        exports = Exports.read(spark, data_dir)
        outputs = JobOutputs(spark, out_dir)
        report_df = self.build(outputs, load_sources(exports, outputs, *self.sources))
        outputs.write_report(self.name, report_df)
        return report_df


def _build_dashboard(
    outputs: JobOutputs, audit: RowAudit, counters: DataFrame, terms: DataFrame
) -> DataFrame:
    weekly_totals = audit.grouped(
        "weekly totals", activity.aggregate_weekly_activity(counters, revenue="revenue")
    )
    quotas = quota.get_monthly_quotas(terms, month="month", amount="quota")
    report_df = audit.unchanged(
        "quota join", recurring.activity_dashboard(weekly_totals, quotas)
    )
    unmatched = report_df.filter(F.isnull("quota")).select(
        *activity.REP_COLUMNS, "week_start_date"
    )
    outputs.log_exceptions("weeks_without_quota", unmatched)
    return report_df


def _build_tracker(
    outputs: JobOutputs, audit: RowAudit, counters: DataFrame
) -> DataFrame:
    weekly_totals = audit.grouped(
        "weekly totals", activity.aggregate_weekly_activity(counters, revenue="revenue")
    )
    return audit.unchanged(
        "weekly movement", recurring.build_progression_tracker(weekly_totals)
    )


def _get_dated_wins(
    outputs: JobOutputs, audit: RowAudit, deals: DataFrame
) -> DataFrame:
    won = is_won().eqNullSafe(True)
    has_date = F.isnotnull("close_date")
    undated_wins = deals.filter(won & ~has_date)
    dated_wins, _ = run_concurrently(
        outputs.spark,
        partial(
            audit.filtered,
            "won and dated",
            deals,
            won & has_date,
            won & ~has_date,
            ~won,
        ),
        partial(
            outputs.log_exceptions, "wins_without_close_date", undated_wins, ["line_id"]
        ),
    )
    return dated_wins


def _build_region_file(
    outputs: JobOutputs, audit: RowAudit, deals: DataFrame
) -> DataFrame:
    quarterly_totals = recurring.aggregate_won_deals_by_quarter(
        _get_dated_wins(outputs, audit, deals)
    )
    return audit.grouped("quarterly totals", quarterly_totals).withColumnRenamed(
        "records", "deals"
    )


def _build_bookings_file(
    outputs: JobOutputs, audit: RowAudit, deals: DataFrame
) -> DataFrame:
    dated_wins = _get_dated_wins(outputs, audit, deals)
    monthly_totals = audit.grouped(
        "monthly totals", recurring.aggregate_won_deals_by_month(dated_wins)
    )
    monthly_trends = formulas.with_monthly_change_and_ytd(
        monthly_totals, "booking_month"
    )
    return audit.unchanged(
        "monthly movement", monthly_trends.withColumnRenamed("records", "deals")
    )


def _build_forecasting_file(
    outputs: JobOutputs, audit: RowAudit, forecasts: DataFrame
) -> DataFrame:
    rep_totals = audit.grouped(
        "rep months",
        forecast.aggregate_monthly_forecasts(forecasts, "manager_name", "rep_id"),
    )
    manager_totals = audit.grouped(
        "manager months", forecast.roll_up_to_managers(rep_totals)
    )
    return forecast.build_forecast_report(rep_totals, manager_totals)


def _build_commission_register(
    outputs: JobOutputs, audit: RowAudit, terms: DataFrame
) -> DataFrame:
    monthly_terms = terms.withColumn("month", F.last_day("month"))
    valid_terms, null_key_terms = split(
        monthly_terms, F.isnotnull("rep_id") & F.isnotnull("month")
    )
    latest_terms = materialize(
        get_max_row_per_key(valid_terms, ["rep_id", "month"], ["line_id"])
    )
    superseded_terms = valid_terms.join(latest_terms, "line_id", "left_anti")
    audit.routed(
        "one record per rep and month", latest_terms, superseded_terms, null_key_terms
    )
    out_of_range_rates = latest_terms.filter(
        outside("commission_rate", policy.COMMISSION_RATE_RANGE)
    )
    exceptions = (
        null_key_terms.withColumn("reason", F.lit("no_rep_or_month"))
        .unionByName(superseded_terms.withColumn("reason", F.lit("replaced")))
        .unionByName(
            out_of_range_rates.withColumn("reason", F.lit("rate_out_of_range"))
        )
    )
    outputs.log_exceptions("commission_terms", exceptions, ["line_id", "reason"])
    return audit.unchanged(
        "commission", commission.build_flat_rate_register(latest_terms)
    )


def _build_revenue_view(
    outputs: JobOutputs, audit: RowAudit, sponsorships: DataFrame, deals: DataFrame
) -> DataFrame:
    sponsor_totals = audit.grouped(
        "sponsor totals", recurring.aggregate_sponsor_revenue(sponsorships)
    )
    won_totals = materialize(recurring.aggregate_won_deals_by_account(deals))
    report_df = audit.unchanged(
        "bookings join", recurring.build_revenue_view(sponsor_totals, won_totals)
    )
    outputs.log_exceptions("revenue_flags", report_df.filter(F.col("flag") != "ok"))
    unmatched_wins = won_totals.join(sponsor_totals, "account_id", "left_anti")
    outputs.log_exceptions("wins_without_sponsorship", unmatched_wins)
    return report_df


DASHBOARD = Report(
    name="weekly_rep_activity_dashboard",
    sources=(layouts.REP_ACTIVITY, layouts.COMMISSION_QUOTA),
    steps=_build_dashboard,
    date_column="week_start_date",
    looks_back_to=_period_start,
)
TRACKER = Report(
    name="weekly_sales_progression_tracker",
    sources=(layouts.REP_ACTIVITY,),
    steps=_build_tracker,
    date_column="week_start_date",
)
BOOKINGS_FILE = Report(
    name="monthly_bookings_file",
    sources=(layouts.REVENUE_BOOKINGS,),
    steps=_build_bookings_file,
    date_column="booking_month",
)
FORECASTING_FILE = Report(
    name="monthly_forecasting_file",
    sources=(layouts.FORECASTING_DATA,),
    steps=_build_forecasting_file,
    date_column="forecast_month",
    looks_back_to=_period_start,
)
COMMISSION_REGISTER = Report(
    name="monthly_commission_register",
    sources=(layouts.COMMISSION_QUOTA,),
    steps=_build_commission_register,
    date_column="month",
    looks_back_to=_year_start,
)
REVENUE_VIEW = Report(
    name="sponsorship_reconciliation_report",
    sources=(layouts.SPONSORSHIP_EXPORT, layouts.REVENUE_BOOKINGS),
    steps=_build_revenue_view,
)
REGION_FILE = Report(
    name="quarterly_region_file",
    sources=(layouts.REVENUE_BOOKINGS,),
    steps=_build_region_file,
)

WEEKLY_REPORTS = (DASHBOARD, TRACKER)
MONTHLY_REPORTS = (BOOKINGS_FILE, FORECASTING_FILE, COMMISSION_REGISTER)


def weekly_rep_activity_dashboard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each rep's weekly activity, close rate and revenue against quota.

    Uses the rep's maximum quota for the month in which the week starts. Weeks without a quota stay
    in the report and are logged, so that a missing quota never hides a rep's revenue.
    """
    return DASHBOARD.write(spark, data_dir, out_dir)


def weekly_sales_progression_tracker(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each rep's weekly totals and their change since the previous reported week.

    A week with under 70% of the previous week's calls is flagged for the manager to review.
    """
    return TRACKER.write(spark, data_dir, out_dir)


def monthly_bookings_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the won amount per rep and month with deal age, change and year-to-date total.

    Deals are attributed to the month they closed. Wins without a close date are logged instead.
    """
    return BOOKINGS_FILE.write(spark, data_dir, out_dir)


def monthly_forecasting_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write both forecasts against actual bookings, by rep and by manager.

    `level` distinguishes rep rows from manager rows, which are rollups of their reps' totals.
    """
    return FORECASTING_FILE.write(spark, data_dir, out_dir)


def monthly_commission_register(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write attainment and commission at each rep's own rate.

    Deduplicates to the latest record per rep and month, so that nobody is paid twice. Superseded
    records, records with a null rep or month, and out-of-range rates are logged.
    """
    return COMMISSION_REGISTER.write(spark, data_dir, out_dir)


def sponsorship_reconciliation_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write every sponsor's revenue against its won bookings, with variances flagged.

    Flagged accounts stay in the view, so its total matches the export. They are also logged, as
    are accounts with won bookings but no sponsorship.
    """
    return REVENUE_VIEW.write(spark, data_dir, out_dir)


def quarterly_region_file(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write won revenue, deal count and largest deal per region and close quarter.

    Uses the same won deals as the monthly bookings file, so the totals of the two reconcile.
    """
    return REGION_FILE.write(spark, data_dir, out_dir)


def current_exception_report(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = policy.DEFAULT_REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write which accounts' revenue is newly flagged, still flagged or cleared since last week.

    Last week's flags are recomputed from the files that had arrived by then, not read from an
    earlier output, so reruns are idempotent. Rejected lines and lines without an account are
    written to a separate output.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    previous_run_time = datetime.combine(as_of - timedelta(weeks=1), policy.REPORT_TIME)
    previous_files = exports.as_of(previous_run_time).current_files()
    tables = load_sources(exports, outputs, *REVENUE_VIEW.sources)

    def get_records_with_run_flags(table: SourceTable) -> DataFrame:
        layout = table.layout
        current_ids = table.files().keys()
        previous_ids = previous_files[layout.name].keys()
        superseded_lines = parsing.parse_lines(
            exports.data_lines(previous_ids - current_ids), layout
        )
        records = table.records().union(
            parsing.get_accepted_records(materialize(superseded_lines), layout)
        )
        file_ids_by_run = {"this_run": current_ids, "previous_run": previous_ids}
        return records.withColumns(
            {run: is_in("file_id", ids) for run, ids in file_ids_by_run.items()}
        )

    def get_excluded_lines(table: SourceTable) -> DataFrame:
        reason = F.when(parsing.is_rejected(), F.col("reason")).otherwise("no_account")
        lines = table.lines().filter(parsing.is_rejected() | F.isnull("account_id"))
        source_name = F.lit(table.layout.name).alias("source_name")
        return lines.select(
            "line_id", "file_id", source_name, reason.alias("reason"), "line_text"
        )

    report_df = materialize(
        recurring.diff_exceptions_between_runs(*map(get_records_with_run_flags, tables))
    )
    outputs.write_report(
        "current_exception_lines",
        reduce(DataFrame.union, map(get_excluded_lines, tables)),
    )
    outputs.write_report("current_exception_report", report_df)
    return report_df


def report_stage_counts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the row count after each stage of the five recurring reports.

    The first three counts come from the load metrics and the last from the report itself. A change
    above 5% raises an alert.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    reports = (*WEEKLY_REPORTS, *MONTHLY_REPORTS)
    sources = {source.name: source for report in reports for source in report.sources}
    tables = dict(zip(sources, load_sources(exports, outputs, *sources.values())))

    def compute_stage_counts(report: Report) -> DataFrame:
        total = tables[report.sources[0].name].total
        report_df = report.build(outputs, list(tables.values()))
        counts = count_stage_rows({"final_output": report_df}).selectExpr(
            f"{total('data_lines')}L as raw_extract",
            f"{total('data_lines') - total('malformed_lines')}L as after_parsing",
            f"{total('valid_records')}L as after_validation",
            "final_output",
        )
        return compare_stage_counts(counts).select(
            F.lit(report.name).alias("report"), "*"
        )

    per_report_counts = run_concurrently(
        spark, *[partial(compute_stage_counts, report) for report in reports]
    )
    stage_counts = materialize(reduce(DataFrame.union, per_report_counts))
    alerts = stage_counts.filter(F.col("validation_status") == policy.ROW_CHANGE_ALERT)
    outputs.alert("report_stage_counts", alerts)
    return stage_counts.orderBy("report", "stage_order")
