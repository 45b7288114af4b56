"""Data quality checks on the typed tables, and joins that route unmatched records for review."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import money_sum_or_zero
from revtally.functions.sales import is_won
from revtally.operators import checks
from revtally.operators.joins import LEFT_ONLY, MATCHED, RIGHT_ONLY, has_join_side
from revtally.reports import quota
from revtally.session import run_concurrently
from revtally.sources.tables import read_table, read_tables
from revtally.storage.audit import RowAudit
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize, materialize_with_metrics

# Expected unique key of each table: an ID column, plus a date column for the monthly tables.
TABLE_KEYS = {
    "revenue_bookings": ["deal_id"],
    "commission_quota": ["rep_id", "quota_month"],
    "forecasting_data": ["rep_id", "forecast_month"],
    "booked_accounts": ["account_id"],
}


def check_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    ranges: Mapping[str, checks.Range] = policy.ACTIVITY_RANGES,
    out_dir: str | None = None,
) -> DataFrame:
    """Annotate each activity row with the range checks it fails.

    No rows are dropped or corrected. Flagged rows are logged, and failures are counted per check.
    """
    rep_activity = read_table(spark, data_dir, "rep_activity")
    checked_rows = checks.flag_out_of_range(
        rep_activity.select("rep_id", "week_start_date", *ranges), ranges
    )
    flagged_rows, failure_counts = materialize_with_metrics(
        checked_rows.filter("flagged"),
        **{
            name: F.count_if(F.array_contains("failed_checks", name)) for name in ranges
        },
    )
    outputs = JobOutputs(spark, out_dir)
    outputs.log_exceptions("activity_out_of_range", flagged_rows)
    outputs.record("range_failures", failure_counts)
    return checked_rows


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would cause join fan-out.

    Exact duplicates can safely be dropped, while conflicting versions need to be resolved.
    """

    def find_duplicates(table_name: str, key_cols: list[str]) -> DataFrame:
        key_date = F.col(key_cols[1]) if len(key_cols) > 1 else F.lit(None).cast("date")
        return checks.find_duplicate_keys(
            read_table(spark, data_dir, table_name), key_cols
        ).select(
            F.lit(table_name).alias("table_name"),
            F.col(key_cols[0]).cast("string").alias("key_id"),
            key_date.alias("key_date"),
            "row_count",
            "versions",
            "kind",
        )

    tasks = [
        partial(find_duplicates, table_name, key_cols)
        for table_name, key_cols in TABLE_KEYS.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def stage_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Count rows after each stage of the bookings pipeline to detect row loss or fan-out.

    A change of more than 5% raises an alert. With `strict`, so does an increase from zero rows.
    """
    tables = read_tables(spark, data_dir, "revenue_bookings", "commission_quota")
    stage_counts = materialize(
        checks.compare_stage_counts(
            quota.count_bookings_rows_by_stage(*tables), strict=strict
        )
    )
    alerts = stage_counts.filter(F.col("validation_status") == policy.ROW_CHANGE_ALERT)
    JobOutputs(spark, out_dir).alert("stage_row_counts", alerts)
    return stage_counts.orderBy("stage_order")


def activity_quota_join(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Join total activity to total quota for each active rep, logging reps missing from either side."""
    tables = read_tables(spark, data_dir, "rep_activity", "commission_quota")
    rep_totals = materialize(quota.compare_activity_to_quota(*tables))
    reason = F.when(has_join_side(LEFT_ONLY), "no_quota").otherwise("no_activity")
    unmatched = rep_totals.filter(~has_join_side(MATCHED)).select(
        "rep_id", reason.alias("reason")
    )
    JobOutputs(spark, out_dir).log_exceptions("unmatched_reps", unmatched)
    return (
        rep_totals.filter(~has_join_side(RIGHT_ONLY))
        .withColumn("matched", has_join_side(MATCHED))
        .drop("side")
    )


def route_unmatched_deals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Join won deals to quotas and write matched, deal-only and quota-only rows to separate folders.

    The job fails unless the three outputs together reconcile with both inputs.
    """
    bookings, quotas = read_tables(
        spark, data_dir, "revenue_bookings", "commission_quota"
    )
    outputs = JobOutputs(spark, out_dir)
    routed = outputs.write_routes(
        "deal_routes", quota.route_won_deals(bookings, quotas), "route"
    )
    agg_exprs = (
        F.count("*").alias("deals"),
        money_sum_or_zero("booking_value").alias("value"),
    )
    routed_quotas = (
        routed.filter(F.col("route") != "no_quota")
        .select(quota.REP_MONTH_KEYS)
        .distinct()
    )
    input_totals, output_totals, input_quota_count, output_quota_count = (
        run_concurrently(
            spark,
            bookings.filter(is_won()).agg(*agg_exprs).first,
            routed.filter(F.col("route") != "no_bookings").agg(*agg_exprs).first,
            quota.get_monthly_quotas(quotas).count,
            routed_quotas.count,
        )
    )
    with RowAudit(outputs, "route_unmatched_deals") as audit:
        audit.expect("won deals", input_totals.deals, output_totals.deals)
        audit.expect("won value", input_totals.value, output_totals.value)
        audit.expect("quota months", input_quota_count, output_quota_count)
    return routed
