"""Sales organisation reports: scorecards, manager history, subtotals and hierarchy rollups."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum_or_zero, percent
from revtally.functions.periods import in_year, month_start, quarter_start
from revtally.functions.sales import is_closed, is_lost, is_won
from revtally.operators.chains import roll_up
from revtally.operators.joins import lookup_join
from revtally.reports.quota import get_monthly_quotas
from revtally.storage.scratch import materialize

ROLLUP_LEVELS = ("org", "region", "manager", "rep")
HIERARCHY_COLUMNS = ["region", "manager_name", "rep_id"]


def build_rep_scorecards(
    reps: DataFrame,
    activity: DataFrame,
    bookings: DataFrame,
    quota: DataFrame,
    forecasts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row per rep with this year's calls, wins, quota attainment and forecast error.

    Each source is pre-aggregated to one row per rep, so all joins share the same partitioning.
    """
    call_totals = (
        activity.filter(in_year("week_start_date", as_of))
        .groupBy("rep_id")
        .agg(F.sum("calls_made").alias("calls"))
    )
    deal_outcomes = (
        bookings.filter(is_closed() & in_year("booking_date", as_of))
        .groupBy("rep_id")
        .agg(
            F.count_if(is_won()).alias("won_deals"),
            F.count_if(is_lost()).alias("lost_deals"),
            F.sum(F.when(is_won(), F.col("booking_value"))).alias("won_value"),
        )
    )
    quota_totals = (
        get_monthly_quotas(quota.filter(in_year("quota_month", as_of)))
        .groupBy("rep_id")
        .agg(F.sum("quota").alias("quota"))
    )
    forecast_errors = (
        forecasts.filter(in_year("forecast_month", as_of))
        .dropna(subset=["actual_bookings", "cy_forecast"])
        .groupBy("rep_id")
        .agg(
            F.sum(F.abs(F.col("actual_bookings") - F.col("cy_forecast"))).alias(
                "forecast_error"
            ),
            F.sum(F.abs("cy_forecast")).alias("forecast_size"),
        )
    )
    rep_metrics = (call_totals, deal_outcomes, quota_totals, forecast_errors)
    scorecards = reduce(
        lambda acc, df: acc.join(df, "rep_id", "left"), rep_metrics, reps
    )
    return scorecards.fillna(0).select(
        "rep_id",
        "manager_name",
        "calls",
        "won_deals",
        "lost_deals",
        "won_value",
        percent("won_deals", "won_deals + lost_deals").alias("win_rate_pct"),
        "quota",
        percent("won_value", "quota").alias("attainment_pct"),
        percent("forecast_error", "forecast_size").alias("forecast_error_pct"),
    )


def build_manager_history(activity: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each rep's manager, valid over [`valid_from`, `valid_to`).

    The manager for a date is the most frequent one in the rep's rows for that date. This leaves
    one row per rep and date, so window partitions are bounded by the number of dates.
    """
    rep_window = Window.partitionBy("rep_id").orderBy("week_start_date")
    weekly_managers = (
        activity.select(
            "rep_id", "week_start_date", F.trim("manager_name").alias("manager_name")
        )
        .dropna()
        .filter(F.col("manager_name") != "")
        .groupBy("rep_id", "week_start_date", "manager_name")
        .count()
        .groupBy("rep_id", "week_start_date")
        .agg(
            F.min(F.struct(-F.col("count"), "manager_name")).manager_name.alias(
                "manager_name"
            )
        )
    )
    manager_changed = ~F.col("manager_name").eqNullSafe(
        F.lag("manager_name").over(rep_window)
    )
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("rep_id").orderBy("valid_from")
    )
    return (
        weekly_managers.withColumn("changed", manager_changed)
        .withColumn("spell", F.count_if("changed").over(rep_window))
        .groupBy("rep_id", "spell", "manager_name")
        .agg(
            F.min("week_start_date").alias("valid_from"),
            F.count("*").alias("weeks_reported"),
        )
        .select(
            "rep_id",
            "valid_from",
            next_valid_from.alias("valid_to"),
            "manager_name",
            next_valid_from.isNull().alias("is_current"),
            "weeks_reported",
        )
    )


def attribute_wins_to_managers(
    bookings: DataFrame, manager_history: DataFrame
) -> DataFrame:
    """Aggregate won deals by month and by the rep's manager as of the booking date.

    Wins before a rep's first history record get a null manager. To avoid a range join, daily
    totals are unioned with manager changes and the manager is forward-filled. Each rep's window
    partition has at most two rows per day.
    """
    daily_wins = (
        bookings.filter(is_won())
        .dropna(subset="booking_date")
        .groupBy("rep_id", F.col("booking_date").alias("day"))
        .agg(F.count("*").alias("deals"), F.sum("booking_value").alias("value"))
    )
    manager_changes = manager_history.select(
        "rep_id", F.col("valid_from").alias("day"), "manager_name"
    )
    # Manager changes have null `deals`, so they sort before wins on the same day.
    rep_window = Window.partitionBy("rep_id").orderBy("day", F.asc_nulls_first("deals"))
    return (
        daily_wins.unionByName(manager_changes, allowMissingColumns=True)
        .withColumn(
            "manager_name", F.last("manager_name", ignorenulls=True).over(rep_window)
        )
        .dropna(subset="deals")
        .groupBy("manager_name", month_start("day").alias("month_start"))
        .agg(
            F.sum("deals").alias("won_deals"),
            money_sum_or_zero("value").alias("won_value"),
        )
    )


def compute_quarterly_subtotals(bookings: DataFrame) -> DataFrame:
    """Aggregate won bookings per quarter at the rep, manager, region and organisation levels.

    `pct_of_parent` is a row's share of the subtotal one level up.
    """
    group_keys = ["quarter_start", *HIERARCHY_COLUMNS]
    depth = len(HIERARCHY_COLUMNS) - sum(F.grouping(name) for name in HIERARCHY_COLUMNS)
    subtotals = materialize(
        bookings.filter(is_won())
        .dropna(subset="booking_date")
        .withColumn("quarter_start", quarter_start("booking_date"))
        .groupingSets(
            [group_keys[: level + 1] for level in range(len(ROLLUP_LEVELS))],
            *group_keys,
        )
        .agg(
            depth.alias("depth"),
            money_sum_or_zero("booking_value").alias("won_value"),
            F.count("*").alias("deals"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )
    depth = F.col("depth")
    parent_keys = {
        f"parent_{name}": F.when(depth > position + 1, F.col(name))
        for position, name in enumerate(HIERARCHY_COLUMNS)
    }
    join_keys = ["depth", "quarter_start", *parent_keys]
    parents = subtotals.filter(depth < len(HIERARCHY_COLUMNS)).select(
        depth + 1, *group_keys, "won_value"
    )
    return lookup_join(
        subtotals.withColumns(parent_keys),
        parents.toDF(*join_keys, "parent_value"),
        join_keys,
        match_nulls=True,
    ).select(
        "quarter_start",
        F.lit(list(ROLLUP_LEVELS))[depth].alias("level"),
        *HIERARCHY_COLUMNS,
        "won_value",
        "deals",
        "accounts",
        percent("won_value", "parent_value").alias("pct_of_parent"),
    )


def roll_up_reporting_hierarchy(
    reps: DataFrame, bookings: DataFrame, as_of: date
) -> DataFrame:
    """Sum each person's won bookings this year, with and without direct and indirect reports.

    A person whose manager is unknown is a root. `depth` and `top_id` are null for nodes in a cycle
    and their descendants.
    """
    rep_totals = (
        bookings.filter(is_won() & in_year("booking_date", as_of))
        .groupBy("rep_id")
        .agg(F.sum("booking_value").alias("own_value"))
    )
    employees = (
        reps.select("rep_id", "manager_id").join(rep_totals, "rep_id", "left").fillna(0)
    )
    manager_lookup = reps.select(
        F.col("rep_id").alias("manager_id"), F.col("rep_id").alias("parent")
    )
    nodes = lookup_join(employees, manager_lookup, ["manager_id"]).select(
        F.col("rep_id").alias("node"),
        "parent",
        "own_value",
        F.lit(1).cast("bigint").alias("org_size"),
        F.col("own_value").alias("org_value"),
    )
    return roll_up(nodes, ["org_size", "org_value"]).select(
        F.col("node").alias("rep_id"),
        F.col("depth").cast("int"),
        F.col("root").alias("top_id"),
        "org_size",
        "own_value",
        F.col("org_value").cast(MONEY_TOTAL_TYPE),
    )
