"""Jobs that ingest the delivered CSV files and validate the deliveries.

Loading is incremental: a file is loaded into the tables in `out_dir` when it is new or has gained
lines. Pass `periods` to force a reload of the files for those periods.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.operators.checks import Range
from revtally.operators.cleansing import split
from revtally.operators.versions import get_max_row_per_key
from revtally.policy import DEFAULT_REPORT_DATE, RAW_ACTIVITY_RANGES
from revtally.reports import deliveries, formulas, recurring
from revtally.session import run_concurrently
from revtally.sources import landing, layouts, parsing
from revtally.sources.exports import Exports
from revtally.sources.headers import HeaderMappedTable
from revtally.sources.loading import get_file_counts, load_sources
from revtally.sources.tables import CSV_COLUMN_RENAMES, read_table
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize
from revtally.storage.tables import KeyedTable

DELIVERY_KEY = ["source_name", "period_start"]
QUOTA_KEY = ["rep_id", "quota_month"]
QUOTA_VALUES = ["monthly_quota", "actual_bookings", "commission_rate"]
QUOTA_SCHEMA = """
    rep_id string, quota_month date, monthly_quota decimal(18,2), actual_bookings decimal(18,2),
    commission_rate decimal(6,4), origin string"""


def land_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str,
    as_of: date = DEFAULT_REPORT_DATE,
) -> DataFrame:
    """Register new CSV files in the landing directory and copy their lines into `data_dir`.

    Run this before any other job that reads delivered files. Overdue files are registered as missing.
    """
    return landing.ingest_landing_files(spark, landing_dir, data_dir, as_of)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    layout: layouts.Layout,
    periods: Collection[date],
    out_dir: str | None,
) -> DataFrame:
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    (source,) = load_sources(exports, outputs, layout, reload=periods)
    return source.records().drop("line_id")


def ingest_rep_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the weekly activity files as typed, cleansed records, with bad lines quarantined."""
    return _ingest(spark, data_dir, layouts.REP_ACTIVITY, periods, out_dir)


def ingest_sponsorship_export(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the weekly sponsorship files as typed, cleansed records, with bad lines quarantined."""
    return _ingest(spark, data_dir, layouts.SPONSORSHIP_EXPORT, periods, out_dir)


def ingest_revenue_bookings(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the monthly deal files with standardized column names, adding each deal's age."""
    deals = _ingest(spark, data_dir, layouts.REVENUE_BOOKINGS, periods, out_dir)
    return formulas.with_deal_age(deals)


def ingest_forecasting_data(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Load the monthly forecast files as typed, cleansed records, with bad lines quarantined."""
    return _ingest(spark, data_dir, layouts.FORECASTING_DATA, periods, out_dir)


def ingest_by_header(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Collection[date] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Load all sources, mapping columns by each file's header, and return each line's parse status.

    Unlike the other ingest jobs, this tolerates schema drift (reordered, added or missing columns),
    so a change in a source system's export does not quarantine a whole delivery.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    tables = load_sources(
        exports, outputs, *layouts.LAYOUTS, reload=periods, kind=HeaderMappedTable
    )
    return reduce(
        DataFrame.union,
        [deliveries.standardize_parsed_lines(t.lines(), t.layout) for t in tables],
    )


def check_delivered_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Mapping[str, Range] = RAW_ACTIVITY_RANGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Return every out-of-range numeric value in the delivered files, by line and field.

    This detects implausible values before they reach a dashboard. The check is non-blocking:
    affected records are logged in full and pass through unchanged. `ranges` is keyed by the column
    names in the file headers.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    current_files = exports.current_files()

    def check_source(layout: layouts.Layout) -> DataFrame:
        lines = exports.data_lines(current_files[layout.name])
        parsed = parsing.parse_lines(lines, layout, keep_blanks=True)
        violations = materialize(
            deliveries.find_range_violations(parsed, layout, ranges)
        )
        outputs.log_exceptions(
            f"implausible_numbers/{layout.name}", violations, ["line_id", "field"]
        )
        return violations.select(
            "line_id",
            "field",
            "file_id",
            "source_name",
            "period_start",
            "value",
            "side",
        )

    tasks = [partial(check_source, layout) for layout in layouts.LAYOUTS]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def upsert_commission_quota(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered quota files into the quotas table, keyed by rep and month.

    The table is seeded from `commission_quota`; `origin` records whether each row was kept, updated
    or inserted relative to that seed. The latest delivered record per key wins, and records with a
    null key are logged as exceptions.
    """
    outputs = JobOutputs(spark, out_dir)
    table = KeyedTable(outputs.tables / "quotas", QUOTA_SCHEMA, QUOTA_KEY)
    if not table.exists():
        seed_quotas = read_table(spark, data_dir, "commission_quota").select(
            QUOTA_KEY + QUOTA_VALUES
        )
        deduplicated = get_max_row_per_key(
            seed_quotas.dropna(subset=QUOTA_KEY), QUOTA_KEY, QUOTA_VALUES
        )
        table.overwrite(deduplicated.withColumn("origin", F.lit("kept")))

    (source,) = load_sources(
        Exports.read(spark, data_dir), outputs, layouts.COMMISSION_QUOTA
    )
    records = source.records().withColumnsRenamed(
        CSV_COLUMN_RENAMES["commission_quota"]
    )
    valid_rows, null_key_rows = split(
        records, F.isnotnull("rep_id") & F.isnotnull("quota_month")
    )
    outputs.log_exceptions("quotas_without_key", null_key_rows, ["line_id"])

    incoming = get_max_row_per_key(
        valid_rows.select("line_id", *QUOTA_KEY, *QUOTA_VALUES), QUOTA_KEY, ["line_id"]
    )
    stored_origins = table.read().select(*QUOTA_KEY, "origin")
    origin = F.when(F.col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    table.upsert(
        incoming.join(stored_origins, QUOTA_KEY, "left").withColumn("origin", origin)
    )
    return table.read()


def exception_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return every rejected or flagged line in the current files, with its reason and raw text.

    This is the audit trail for lines that reports exclude or accept with a warning. The stored log
    is append-only, and reruns do not create duplicate entries.
    """
    sources = load_sources(
        Exports.read(spark, data_dir), JobOutputs(spark, out_dir), *layouts.LAYOUTS
    )
    return reduce(DataFrame.union, [source.logged_lines() for source in sources])


def validation_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    minimum_lines: int = 1,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate each delivery and persist its verdict: hold, flag or pass.

    Incomplete and late deliveries are held and raise an alert. Out-of-range records and sponsors
    whose revenue differs from their won bookings are logged, and only flag their delivery.
    """
    exports = Exports.read(spark, data_dir)
    outputs = JobOutputs(spark, out_dir)
    sources = load_sources(exports, outputs, *layouts.LAYOUTS)
    records_by_source = {source.layout.name: source.records() for source in sources}
    sponsorships = records_by_source["sponsorship_export"]
    deals = records_by_source["revenue_bookings"]
    revenue = recurring.build_revenue_view(
        recurring.aggregate_sponsor_revenue(sponsorships),
        recurring.aggregate_won_deals_by_account(deals),
    )
    revenue_variances = materialize(revenue.filter(F.col("flag") == "variance"))
    outputs.log_exceptions("revenue_flags", revenue_variances)

    checked_deliveries = deliveries.with_completeness(
        exports.deliveries, get_file_counts(sources), minimum_lines
    )
    verdicts = deliveries.validate_deliveries(
        checked_deliveries, sponsorships, revenue_variances
    )
    table = KeyedTable(outputs.tables / "verdicts", verdicts.schema, DELIVERY_KEY)
    table.overwrite(verdicts)
    outputs.alert("held_deliveries", table.read().filter(F.col("verdict") == "hold"))
    return table.read()


def delivery_scorecard(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute on-time delivery and error rates per source, to show which system delays reporting."""
    exports = Exports.read(spark, data_dir)
    sources = load_sources(exports, JobOutputs(spark, out_dir), *layouts.LAYOUTS)
    checked_deliveries = deliveries.with_completeness(
        exports.deliveries, get_file_counts(sources)
    )
    return deliveries.compute_source_reliability(checked_deliveries)


def infer_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all delivered lines and report type mismatches.

    An inferred type that differs from the declared type indicates schema drift in the source system.
    """
    return deliveries.infer_source_schemas(Exports.read(spark, data_dir))


def resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each re-sent file against the file it replaced, to explain restated reports."""
    return deliveries.diff_resent_files(Exports.read(spark, data_dir))
