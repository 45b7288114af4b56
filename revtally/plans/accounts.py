"""Account jobs: revenue system reconciliation, identity resolution and retention."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revtally.operators.copies import COPY_COUNT_COLUMN
from revtally.policy import DEFAULT_REPORT_DATE
from revtally.reports import accounts, discrepancies, identities, reconciliation
from revtally.session import run_concurrently
from revtally.sources.tables import read_table, read_tables
from revtally.storage.outputs import JobOutputs
from revtally.storage.scratch import materialize

REVENUE_TABLES = ("sponsorship_export", "booked_accounts")


def _load_revenue_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconciliation.union_revenue_entries(
        *read_tables(spark, data_dir, *REVENUE_TABLES)
    )


def _load_current_account_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return identities.resolve_account_ids(
        read_table(spark, data_dir, "account_redirects")
    )


def reconcile_sources(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return accounts that are missing from one revenue system or whose revenue differs materially.

    These should be resolved before revenue is reported. `strict` also includes accounts for which
    one system has rows but no amount.
    """
    return reconciliation.reconcile(
        *read_tables(spark, data_dir, *REVENUE_TABLES), strict=strict
    )


def reconcile_sources_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every account in either revenue system, including reconciled ones."""
    source_dfs = read_tables(spark, data_dir, *REVENUE_TABLES)
    return reconciliation.reconcile(*source_dfs, exceptions_only=False)


def reconcile_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts present in both revenue systems whose revenue differs by more than 500."""
    return reconciliation.find_matched_discrepancies(
        *read_tables(spark, data_dir, *REVENUE_TABLES)
    )


def resolve_deprecated_accounts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Map each deprecated account id to its current id.

    A successor may itself be deprecated, so redirects are followed transitively with no depth
    limit. Ids in a redirect cycle are left unresolved and logged for correction.
    """
    resolved_df = _load_current_account_ids(spark, data_dir)
    cyclic_ids_df = resolved_df.filter(F.col("status") == "loop").select(
        "old_account_id"
    )
    JobOutputs(spark, out_dir).log_exceptions("redirect_loops", cyclic_ids_df)
    return resolved_df


def reconcile_resolved_accounts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return every account's reconciliation status after mapping deprecated ids to current ones.

    This stops revenue booked under an old id from appearing as two missing accounts. Rows whose id
    is null or in a redirect cycle are logged.
    """
    entries_df = _load_revenue_entries(spark, data_dir)
    resolved_df = _load_current_account_ids(spark, data_dir)
    unresolvable_df = reconciliation.find_unresolvable_entries(entries_df, resolved_df)
    JobOutputs(spark, out_dir).log_exceptions("unresolvable_revenue", unresolvable_df)
    return reconciliation.reconcile_current_ids(entries_df, resolved_df)


def inner_join_loss_audit(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Report how many rows and how much revenue an inner join on account id would drop, and why.

    The dropped rows are written to the exception log in full, including duplicates, with their join
    outcome in `fate`.
    """
    booked_df, redirects_df = read_tables(
        spark, data_dir, "booked_accounts", "account_redirects"
    )
    known_ids_df = materialize(
        reconciliation.get_known_account_ids(booked_df, redirects_df)
    )
    amount_by_table = {
        "sponsorship_export": F.col("sponsorship_revenue"),
        "revenue_bookings": F.col("booking_value"),
        "activity_log": F.lit(0),
    }
    outputs = JobOutputs(spark, out_dir)

    def audit_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        outcomes_df = materialize(
            reconciliation.classify_join_outcomes(
                df, amount_by_table[table_name], known_ids_df
            )
        )
        unmatched_df = outcomes_df.dropna(subset="lost").selectExpr(
            "lost.*", "fate", f"row_count as {COPY_COUNT_COLUMN}"
        )
        outputs.log_exceptions(f"unmatched_accounts/{table_name}", unmatched_df)
        return outcomes_df

    outcome_dfs = run_concurrently(
        spark, *[partial(audit_table, table_name) for table_name in amount_by_table]
    )
    return reconciliation.summarize_join_losses(dict(zip(amount_by_table, outcome_dfs)))


def explain_discrepancies(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Break down each account's revenue variance into likely causes and an unexplained residual.

    The causes are duplicate rows, deprecated ids, credit notes, mistyped amounts, timing, missing
    amounts and missing rows. The components sum to the variance, so only the residual needs manual
    investigation.
    """
    source_dfs = read_tables(spark, data_dir, *REVENUE_TABLES, "revenue_bookings")
    return discrepancies.explain_variances(
        *source_dfs, _load_current_account_ids(spark, data_dir), as_of
    )


def duplicate_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster account ids by customer, linking them through redirects and shared names.

    A cluster with several ids is a merge candidate. Each cluster is identified by its smallest id.
    """
    redirects_df = read_table(spark, data_dir, "account_redirects")
    return identities.cluster_accounts(
        _load_revenue_entries(spark, data_dir), redirects_df
    )


def match_orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match, by name, the accounts that appear in only one revenue system.

    Every pair of names within edit distance 2 is returned as a candidate for manual review.
    """
    return identities.fuzzy_match_orphan_accounts(
        _load_revenue_entries(spark, data_dir)
    )


def account_quarter_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, reactivated and lapsed accounts per quarter, with their revenue.

    This separates growth through acquisition from retention of existing accounts.
    """
    return accounts.compute_quarterly_account_churn(
        read_table(spark, data_dir, "revenue_bookings")
    )


def sponsor_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year sponsor renewal and revenue retention for each event series.

    This shows which events retain sponsors. A year is included once the next year has contracts.
    """
    return accounts.compute_renewal_rates(
        read_table(spark, data_dir, "sponsorship_export")
    )


def event_inventory_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize floor space, speaking sessions and revenue by event and sponsorship level.

    Floor space is limited, so the revenue per square foot shows which levels are underpriced.
    """
    return accounts.compute_inventory_yield(
        read_table(spark, data_dir, "sponsorship_export")
    )


def account_revenue_concentration(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Rank all accounts by won revenue in the report year, with the cumulative revenue share.

    The faster that share approaches 1, the more concentrated revenue is in a few accounts.
    """
    return accounts.compute_revenue_concentration(
        read_table(spark, data_dir, "revenue_bookings"), as_of
    )
