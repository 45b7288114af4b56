"""Reconcile revenue between the sponsorship export and the bookings system.

Both sides are aggregated per account before the join. This avoids skew from accounts with many
contracts and lets the join reuse the partitioning of the two aggregations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import (
    money_difference,
    money_sum,
    money_sum_or_zero,
    coalesce_zero,
    percent,
)
from revtally.functions.bands import ThresholdBands
from revtally.operators.joins import (
    LEFT_ONLY,
    RIGHT_ONLY,
    full_join_one_to_one,
    salted_lookup_join,
    has_join_side,
)
from revtally.storage.scratch import materialize


def reconciliation_status(
    in_sponsorship: Column,
    in_bookings: Column,
    variance: ThresholdBands = policy.VARIANCE_BANDS,
) -> Column:
    """Classify an account by its presence in each system and its revenue difference.

    Requires the `revenue_in_sponsorship` and `revenue_in_bookings` columns.
    """
    difference = F.abs(F.col("revenue_in_sponsorship") - F.col("revenue_in_bookings"))
    return (
        F.when(~in_sponsorship, policy.MISSING_IN_SPONSORSHIP)
        .when(~in_bookings, policy.MISSING_IN_BOOKINGS)
        .when(difference.isNull(), policy.REVENUE_MISSING)
        .otherwise(variance.of(difference))
    )


def union_revenue_entries(sponsorships: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union both systems' batch or streaming rows as account, `is_sponsorship` and `amount`."""
    columns = ("account_id", "account_name", "is_sponsorship", "amount")
    return (
        sponsorships.select(
            "account_id", "account_name", F.lit(True), "sponsorship_revenue"
        )
        .union(
            bookings.select(
                "account_id", "account_name", F.lit(False), "booked_revenue"
            )
        )
        .toDF(*columns)
    )


def compute_account_statuses(
    entries: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute both systems' totals and the status per account from batch or streaming entries."""
    is_sponsorship = F.col("is_sponsorship")
    amount = F.col("amount")
    status = reconciliation_status(F.col("in_sponsorship"), F.col("in_bookings"))
    return (
        entries.groupBy("account_id")
        .agg(
            *extra_aggregates,
            money_sum(F.when(is_sponsorship, amount)).alias("revenue_in_sponsorship"),
            money_sum(F.when(~is_sponsorship, amount)).alias("revenue_in_bookings"),
            F.bool_or(is_sponsorship).alias("in_sponsorship"),
            F.bool_or(~is_sponsorship).alias("in_bookings"),
        )
        .withColumn("reconciliation_status", status)
        .drop("in_sponsorship", "in_bookings")
    )


def _aggregate_account_revenue(
    df: DataFrame, amount_col: str, system: str
) -> DataFrame:
    return df.groupBy("account_id").agg(
        F.min("account_name").alias(f"name_in_{system}"),
        F.sum(amount_col).alias(f"revenue_in_{system}"),
    )


def reconcile(
    sponsorships: DataFrame,
    bookings: DataFrame,
    *,
    variance: ThresholdBands = policy.VARIANCE_BANDS,
    exceptions_only: bool = True,
    strict: bool = False,
) -> DataFrame:
    """Return accounts missing from one system or differing in revenue, largest discrepancy first.

    Null account ids never match: each system's null-id rows are aggregated into one account and
    reported as missing from the sponsorship export. `strict` also includes accounts that exist in
    both systems but have null revenue in one. If `exceptions_only` is false, return all accounts.
    """
    accounts = full_join_one_to_one(
        _aggregate_account_revenue(sponsorships, "sponsorship_revenue", "sponsorship"),
        _aggregate_account_revenue(bookings, "booked_revenue", "bookings"),
        ["account_id"],
    )
    sponsorship_col = "revenue_in_sponsorship"
    bookings_col = "revenue_in_bookings"
    discrepancy = F.abs(
        money_difference(coalesce_zero(sponsorship_col), coalesce_zero(bookings_col))
    )
    status = reconciliation_status(
        in_sponsorship=~has_join_side(RIGHT_ONLY) & F.isnotnull("account_id"),
        in_bookings=~has_join_side(LEFT_ONLY),
        variance=variance,
    )
    classified = accounts.withColumn("discrepancy_amount", discrepancy).select(
        "account_id",
        F.coalesce("name_in_sponsorship", "name_in_bookings").alias("account_name"),
        sponsorship_col,
        bookings_col,
        "discrepancy_amount",
        percent(
            "discrepancy_amount", f"coalesce({bookings_col}, {sponsorship_col})"
        ).alias("discrepancy_pct"),
        status.alias("reconciliation_status"),
    )
    if exceptions_only:
        excluded = (
            [variance.otherwise]
            if strict
            else [variance.otherwise, policy.REVENUE_MISSING]
        )
        classified = classified.filter(~F.col("reconciliation_status").isin(excluded))
    return classified.orderBy(F.desc("discrepancy_amount"), "account_id")


def find_matched_discrepancies(
    sponsorships: DataFrame,
    bookings: DataFrame,
    tolerance: int = policy.VARIANCE_TOLERANCE,
) -> DataFrame:
    """Return accounts present in both systems whose revenue differs by more than `tolerance`."""
    sponsorship_totals = _aggregate_account_revenue(
        sponsorships, "sponsorship_revenue", "sponsorship_export"
    )
    booking_totals = _aggregate_account_revenue(
        bookings, "booked_revenue", "bookings_system"
    )
    revenue_cols = ("revenue_in_sponsorship_export", "revenue_in_bookings_system")
    return (
        sponsorship_totals.join(booking_totals, "account_id")
        .select(
            "account_id",
            F.col("name_in_sponsorship_export").alias("account_name"),
            *revenue_cols,
            F.abs(money_difference(*revenue_cols)).alias("discrepancy"),
        )
        .filter(F.col("discrepancy") > tolerance)
        .orderBy(F.desc("discrepancy"), "account_id")
    )


def reconcile_current_ids(entries: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Compute each account's status after mapping deprecated ids to their current ids."""
    totals_by_id = (
        entries.dropna(subset="account_id")
        .groupBy(F.col("account_id").alias("old_account_id"), "is_sponsorship")
        .agg(money_sum_or_zero("amount").alias("amount"))
    )
    redirected = totals_by_id.join(resolved_ids, "old_account_id", "left").withColumn(
        "account_id", F.coalesce("current_account_id", "old_account_id")
    )
    return compute_account_statuses(
        redirected, F.count_distinct("old_account_id").alias("source_ids")
    )


def find_unresolvable_entries(entries: DataFrame, resolved_ids: DataFrame) -> DataFrame:
    """Return revenue entries that cannot be resolved to a current id, with the `reason`."""
    cyclic_ids = resolved_ids.filter(F.col("status") == "loop").select(
        F.col("old_account_id").alias("account_id"),
        F.lit("redirect_loop").alias("reason"),
    )
    reason = F.when(F.isnull("account_id"), "null_id").otherwise(F.col("reason"))
    flagged = salted_lookup_join(entries, materialize(cyclic_ids), ["account_id"])
    return flagged.withColumn("reason", reason).dropna(subset="reason")


def get_known_account_ids(bookings: DataFrame, redirects: DataFrame) -> DataFrame:
    """Return the distinct account ids that are in the bookings (`is_booked`) or deprecated."""
    return (
        bookings.select("account_id", F.lit(True).alias("is_booked"))
        .union(redirects.select("old_account_id", F.lit(False)))
        .groupBy("account_id")
        .agg(F.bool_or("is_booked").alias("is_booked"))
    )


def _join_outcome() -> Column:
    return (
        F.when(F.isnull("account_id"), "null_id")
        .when(F.col("is_booked"), "matched")
        .when(F.isnotnull("is_booked"), "deprecated_id")
        .otherwise("unknown_id")
    )


def classify_join_outcomes(
    df: DataFrame, amount: Column, known_ids: DataFrame
) -> DataFrame:
    """Compute `row_count`, `amount` and the inner join outcome (`fate`) per account in one pass.

    Rows that the join would drop are counted per distinct row, which is stored in `lost`.
    """
    unmatched_row = F.when(F.col("fate") != "matched", F.struct(df.columns))
    return (
        salted_lookup_join(df, known_ids, ["account_id"])
        .withColumn("fate", _join_outcome())
        .groupBy("account_id", "fate", unmatched_row.alias("lost"))
        .agg(F.count("*").alias("row_count"), money_sum_or_zero(amount).alias("amount"))
    )


def summarize_join_losses(outcomes: dict[str, DataFrame]) -> DataFrame:
    """Summarize rows, accounts and amount per table and join outcome.

    `outcomes` maps each table name to its `classify_join_outcomes` result.
    """
    labeled_dfs = [
        outcomes[name].drop("lost").withColumn("table_name", F.lit(name))
        for name in outcomes
    ]
    table_size = F.sum("row_count").over(Window.partitionBy("table_name"))
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("table_name", "fate")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("account_id").alias("accounts"),
            money_sum_or_zero("amount").alias("amount"),
        )
        .withColumn("table_size", table_size)
        .withColumn("pct_of_rows", percent("row_count", "table_size"))
        .drop("table_size")
    )
