"""Data quality reports on delivered files: completeness, timeliness and schema conformance."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions import csv_text
from revtally.functions.arithmetic import percent
from revtally.operators.checks import Range, outside
from revtally.operators.joins import lookup_join
from revtally.sources import parsing
from revtally.sources.exports import Exports, lookup_by_source
from revtally.sources.inference import infer_types
from revtally.sources.layouts import Layout


def with_file_counts(deliveries: DataFrame, file_counts: DataFrame) -> DataFrame:
    """Add the current file's counts to each delivery, using zero if it has no data lines."""
    return deliveries.join(file_counts, "file_id", "left").fillna(
        0, file_counts.columns
    )


def with_completeness(
    deliveries: DataFrame, file_counts: DataFrame, minimum_lines: int = 1
) -> DataFrame:
    """Add the current file's counts and a `complete` flag to each delivery.

    A file is complete if it has at least `minimum_lines` data lines and at least half as many as
    the source's previous period. This keeps a truncated file from passing as a low-volume week.
    """
    source_window = Window.partitionBy("source_name").orderBy("period_start")
    threshold = (
        F.lag("data_lines").over(source_window) * policy.MIN_SHARE_OF_PREVIOUS_FILE
    )
    is_complete = F.col("data_lines") >= F.greatest(F.lit(minimum_lines), threshold)
    return with_file_counts(deliveries, file_counts).withColumn("complete", is_complete)


def validate_deliveries(
    deliveries: DataFrame, sponsorships: DataFrame, variance_accounts: DataFrame
) -> DataFrame:
    """Hold incomplete or late deliveries; flag those with out-of-range values or variances."""
    accounts_per_file = sponsorships.select("file_id", "account_id").distinct()
    variance_counts = (
        lookup_join(accounts_per_file, variance_accounts, ["account_id"], "left_semi")
        .groupBy("file_id")
        .agg(F.count("*").alias("variances"))
    )
    verdict = (
        F.when(~(F.col("complete") & F.col("on_time")), "hold")
        .when((F.col("out_of_range") > 0) | (F.col("variances") > 0), "flag")
        .otherwise("pass")
    )
    return (
        deliveries.join(variance_counts, "file_id", "left")
        .fillna({"variances": 0})
        .select(
            "source_name",
            "period_start",
            "data_lines",
            "complete",
            "on_time",
            "out_of_range",
            "variances",
            verdict.alias("verdict"),
        )
    )


def compute_publication_status(
    deliveries: DataFrame, sources: Collection[Layout]
) -> DataFrame:
    """Mark each period as 'published' or 'held' for reports that depend on all of `sources`.

    A source with no file listed for the period counts as both late and incomplete.
    """

    def count_failures(check_column: str) -> Column:
        return (len(sources) - F.count_if(check_column)).cast("int")

    is_held = count_failures("on_time") + count_failures("complete") > 0
    return (
        deliveries.filter(
            F.col("source_name").isin([source.name for source in sources])
        )
        .groupBy("period_start")
        .agg(
            count_failures("on_time").alias("late_sources"),
            count_failures("complete").alias("short_sources"),
            F.when(is_held, "held").otherwise("published").alias("outcome"),
            F.sum("valid_records").alias("valid_records"),
            F.sum(F.col("data_lines") - F.col("valid_records")).alias(
                "exception_lines"
            ),
        )
    )


def compute_source_reliability(deliveries: DataFrame) -> DataFrame:
    """Compute on-time, completeness and line-level error rates for each source."""
    return deliveries.groupBy("source_name").agg(
        F.count("*").alias("periods"),
        F.count_if("resent").alias("resent_periods"),
        percent("count_if(on_time)", "count(*)").alias("on_time_pct"),
        percent("count_if(complete)", "count(*)").alias("complete_pct"),
        F.sum("data_lines").alias("total_lines"),
        percent("sum(malformed_lines)", "sum(data_lines)").alias("malformed_pct"),
        percent("sum(out_of_range)", "sum(data_lines)").alias("out_of_range_pct"),
    )


def standardize_parsed_lines(parsed: DataFrame, layout: Layout) -> DataFrame:
    """Project header-parsed lines onto a common schema, nulling the values of rejected lines."""

    def value_if_loaded(column: str | None, data_type: str) -> Column:
        value = (
            F.col(column) if column in layout.columns else F.lit(None).cast(data_type)
        )
        return F.when(~parsing.is_rejected(), value)

    return parsed.select(
        "line_id",
        "file_id",
        F.lit(layout.name).alias("source_name"),
        F.when(parsing.is_rejected(), F.col("reason"))
        .otherwise("loaded")
        .alias("outcome"),
        "absent_columns",
        *[value_if_loaded(key, "string").alias(key) for key in parsing.KEY_COLUMNS],
        value_if_loaded(layout.dated_by, "date").alias("record_date"),
        value_if_loaded(layout.amount, csv_text.MONEY.spark_type).alias("amount"),
    )


def find_range_violations(
    parsed: DataFrame, layout: Layout, ranges: Mapping[str, Range]
) -> DataFrame:
    """Return one row per record and out-of-range `field`, with its `value` and violated `side`."""

    def build_violation(field: str) -> Column:
        column, (low, high) = layout.renames.get(field, field), ranges.get(
            field, (None, None)
        )
        side = (
            F.when(outside(column, (low, None)), "low").otherwise("high").alias("side")
        )
        value = F.col(column).cast("decimal(20,4)").alias("value")
        violation = F.struct(F.lit(field).alias("field"), value, side)
        return F.when(~parsing.is_rejected() & outside(column, (low, high)), violation)

    numeric_fields = [
        field
        for field, dtype in layout.kept_fields.items()
        if dtype in parsing.VALID_RANGES_BY_TYPE
    ]
    violations = F.array_compact(
        F.array([build_violation(field) for field in numeric_fields])
    )
    return parsed.select("*", F.inline(violations)).drop("reason", "line_text")


def infer_source_schemas(exports: Exports) -> DataFrame:
    """Infer each source's column types from its current files, ignoring the declared types."""
    line = F.col("line_text")
    file_ids = [
        file_id for files in exports.current_files().values() for file_id in files
    ]

    def parse_fields(layout: Layout) -> Column:
        is_well_formed = csv_text.has_valid_quoting(line, layout.delimiter)
        return F.when(is_well_formed, csv_text.split_fields(line, layout.delimiter))

    lines = exports.data_lines(file_ids).withColumn(
        "fields", lookup_by_source(parse_fields)
    )
    field_count_matches = F.size("fields") == lookup_by_source(
        lambda layout: F.lit(len(layout.fields))
    )
    column_names = lookup_by_source(lambda layout: F.lit(list(layout.fields)))
    return infer_types(
        lines, F.when(field_count_matches, F.col("fields")), ["source_name"]
    ).select(
        "source_name",
        "position",
        F.element_at(column_names, F.col("position")).alias("column_name"),
        "inferred_type",
        "filled_values",
        "misfit_values",
    )


def diff_resent_files(exports: Exports) -> DataFrame:
    """Return lines whose occurrence count differs between a resent file and the one it replaced."""
    version_window = Window.partitionBy("source_name", "period_start").orderBy(
        "file_id"
    )
    file_pairs = exports.files.select(
        F.col("file_id").alias("later"),
        F.lag("file_id").over(version_window).alias("replaced_file_id"),
    ).dropna()
    # A file appears in at most two comparisons: with its previous version and with its next one.
    pair_members = file_pairs.withColumn(
        "file_id", F.explode(F.array("later", "replaced_file_id"))
    )
    lines = exports.data_lines({row.file_id for row in pair_members.collect()})
    is_later = F.col("file_id") == F.col("later")
    old_count = F.col("times_before")
    new_count = F.col("times_after")
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("recounted")
    )
    return (
        lines.join(pair_members, "file_id")
        .groupBy(
            "later", "line_text", "source_name", "period_start", "replaced_file_id"
        )
        .agg(
            F.count_if(~is_later).alias("times_before"),
            F.count_if(is_later).alias("times_after"),
        )
        .filter(old_count != new_count)
        .withColumn("change", change_type)
        .withColumnRenamed("later", "file_id")
    )
