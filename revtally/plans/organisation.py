"""Jobs that report on the sales organisation and its hierarchy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revtally.policy import DEFAULT_REPORT_DATE
from revtally.reports import organisation
from revtally.sources.tables import read_table, read_tables
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import KeyedTable


def rep_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return one row per rep with this year's calls, wins, quota attainment and forecast error.

    The scorecard is used for annual reviews, so reps with no results are also included.
    """
    table_names = (
        "reps",
        "rep_activity",
        "revenue_bookings",
        "commission_quota",
        "forecasting_data",
    )
    return organisation.build_rep_scorecards(
        *read_tables(spark, data_dir, *table_names), as_of
    )


def rep_team_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored history of rep-to-manager assignments (SCD Type 2).

    A point-in-time join on it attributes results to the manager at the time, not the current one.
    """
    manager_history = organisation.build_manager_history(
        read_table(spark, data_dir, "rep_activity")
    )
    table_path = JobOutputs(spark, out_dir).tables / "team_history"
    table = KeyedTable(table_path, manager_history.schema, ["rep_id", "valid_from"])
    table.overwrite(manager_history)
    return table.read()


def credited_team_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute monthly won bookings to the rep's manager as of each win date.

    The manager comes from the team history rather than the denormalized name on the deal, so past
    results stay with the original team when a rep transfers.
    """
    bookings, rep_activity = read_tables(
        spark, data_dir, "revenue_bookings", "rep_activity"
    )
    return organisation.attribute_wins_to_managers(
        bookings, organisation.build_manager_history(rep_activity)
    )


def org_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quarterly won bookings with subtotals by rep, manager, region and organisation.

    Each row includes its share of the parent level, for drilling down from the total to a rep.
    """
    return organisation.compute_quarterly_subtotals(
        read_table(spark, data_dir, "revenue_bookings")
    )


def management_chain_rollup(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Roll up this year's won bookings through the reporting hierarchy, to any depth.

    Each leader's row shows the headcount and bookings of all their direct and indirect reports.
    """
    reps, bookings = read_tables(spark, data_dir, "reps", "revenue_bookings")
    return organisation.roll_up_reporting_hierarchy(reps, bookings, as_of)
