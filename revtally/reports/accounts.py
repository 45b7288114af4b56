"""Account churn, renewal, revenue concentration and sponsorship inventory reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revtally.functions.arithmetic import (
    MONEY_TOTAL_TYPE,
    money_sum_or_zero,
    coalesce_zero,
    percent,
    ratio,
)
from revtally.functions.csv_text import parse_yes_no
from revtally.functions.periods import in_year, quarter_start
from revtally.functions.sales import is_won
from revtally.operators.cleansing import trim_texts
from revtally.operators.ranking import with_global_ranking, with_group_total
from revtally.storage.scratch import materialize, materialize_with_metrics


def compute_quarterly_account_churn(bookings: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed accounts per quarter, with their won value.

    An account is active in any quarter in which it has a won deal. It lapses in the first inactive
    quarter after an active one, provided the data extends to that quarter.
    """
    quarter = F.col("quarter_start")
    account_window = Window.partitionBy("account_id").orderBy(quarter)
    active_quarters = (
        bookings.filter(is_won())
        .dropna(subset=["account_id", "booking_date"])
        .groupBy("account_id", quarter_start("booking_date").alias("quarter_start"))
        .agg(money_sum_or_zero("booking_value").alias("value"))
        .withColumns(
            {
                "last_active": F.lag(quarter).over(account_window),
                "last_value": F.lag("value").over(account_window),
                "next_active": F.lead(quarter).over(account_window),
            }
        )
    )

    def build_movement_struct(*values: Column) -> Column:
        field_names = ("quarter_start", "movement", "value", "prev_value")
        return F.struct(
            *[value.alias(name) for name, value in zip(field_names, values)]
        )

    is_retained = F.col("last_active") == F.add_months(quarter, -3)
    returning_type = F.when(is_retained, "retained").otherwise("reactivated")
    movement_type = F.when(F.isnull("last_active"), "new").otherwise(returning_type)
    active_row = build_movement_struct(
        quarter, movement_type, F.col("value"), F.when(is_retained, F.col("last_value"))
    )
    lapsed_row = build_movement_struct(
        F.add_months(quarter, 3), F.lit("lapsed"), F.lit(None), F.col("value")
    )
    is_active_next = F.col("next_active") == F.add_months(quarter, 3)
    movements, metrics = materialize_with_metrics(
        active_quarters.select(
            F.inline(
                F.when(is_active_next, F.array(active_row)).otherwise(
                    F.array(active_row, lapsed_row)
                )
            )
        )
        .groupBy("quarter_start", "movement")
        .agg(
            F.count("*").alias("accounts"),
            money_sum_or_zero("value").alias("value"),
            money_sum_or_zero("prev_value").alias("prev_value"),
        ),
        last_quarter=F.max(F.when(F.col("movement") != "lapsed", quarter)).cast(
            "string"
        ),
    )
    return movements.filter(quarter <= F.lit(metrics["last_quarter"]).cast("date"))


def compute_renewal_rates(sponsorships: DataFrame) -> DataFrame:
    """Compute next-year sponsor renewal and net revenue retention per event series and year.

    Each contract is exploded into two rows: one for its own year and one, flagged `follows`, for
    the previous year. This groups an account's consecutive years without a self-join.
    """
    # Event names have the format "<series> <year>".
    event_name = F.trim("event_name")
    has_year_suffix = F.substring(event_name, -6, 6).rlike("(?s). [0-9]{4}")
    is_next_year = F.col("follows")
    amount = F.col("sponsorship_revenue")
    account_years = (
        sponsorships.filter(F.isnotnull("account_id") & has_year_suffix)
        .withColumn("series", F.left(event_name, F.length(event_name) - 5))
        .withColumn("event_year", F.substring(event_name, -4, 4).try_cast("int"))
        .withColumn("follows", F.explode(F.lit([False, True])))
        .groupBy(
            "series",
            (F.col("event_year") - is_next_year.cast("int")).alias("yr"),
            "account_id",
        )
        .agg(
            F.bool_or(~is_next_year).alias("sponsored"),
            F.bool_or(is_next_year).alias("came_next"),
            F.sum(F.when(~is_next_year, amount)).alias("revenue"),
            F.sum(F.when(is_next_year, amount)).alias("next_revenue"),
        )
    )
    sponsored = F.col("sponsored")
    sponsored_next_year = F.col("came_next")
    return (
        account_years.groupBy("series", "yr")
        .agg(
            F.count_if(sponsored).alias("sponsors"),
            F.count_if(sponsored & sponsored_next_year).alias("renewed"),
            F.count_if(~sponsored).alias("new_sponsors"),
            money_sum_or_zero("revenue").alias("revenue"),
            money_sum_or_zero(F.when(sponsored, F.col("next_revenue"))).alias(
                "renewed_revenue"
            ),
        )
        .filter(
            (F.col("sponsors") > 0) & (F.col("renewed") + F.col("new_sponsors") > 0)
        )
        .withColumn("renewal_pct", percent("renewed", "sponsors"))
        .withColumn("net_retention_pct", percent("renewed_revenue", "revenue"))
    )


def compute_revenue_concentration(bookings: DataFrame, as_of: date) -> DataFrame:
    """Rank accounts with positive won value in the `as_of` year and add their cumulative share."""
    account_totals = materialize(
        bookings.filter(is_won() & in_year("booking_date", as_of))
        .dropna(subset="account_id")
        .groupBy("account_id")
        .agg(money_sum_or_zero("booking_value").alias("won_value"))
        .filter(F.col("won_value") > 0)
    )
    return with_global_ranking(account_totals, "won_value", "org").select(
        "account_id",
        "won_value",
        "org_rank",
        F.col("org_cumulative").cast(MONEY_TOTAL_TYPE).alias("cumulative_value"),
        ratio("won_value", "org_total").alias("share"),
        ratio("org_cumulative", "org_total").alias("cumulative_share"),
    )


def compute_inventory_yield(sponsorships: DataFrame) -> DataFrame:
    """Aggregate contracts, sessions, floor space and revenue per event and sponsorship level.

    Only contracts with a positive booth size count as booths and towards revenue per square foot.
    """
    group_keys = ["event_name", "sponsorship_level"]
    has_booth = F.col("booth_size_sqft") > 0
    level_totals = materialize(
        trim_texts(sponsorships, group_keys)
        .groupBy(group_keys)
        .agg(
            F.count("*").alias("contracts"),
            F.count_distinct("account_id").alias("sponsors"),
            money_sum_or_zero("sponsorship_revenue").alias("revenue"),
            F.count_if(parse_yes_no("speaking_session")).alias("speaking_sessions"),
            F.count_if(has_booth).alias("booths"),
            coalesce_zero(F.sum(F.when(has_booth, F.col("booth_size_sqft")))).alias(
                "booth_sqft"
            ),
            money_sum_or_zero(F.when(has_booth, F.col("sponsorship_revenue"))).alias(
                "booth_revenue"
            ),
        )
    )
    return (
        with_group_total(level_totals, "revenue", ["event_name"], "event_revenue")
        .withColumn("revenue_per_sqft", ratio("booth_revenue", "booth_sqft"))
        .withColumn("share_of_event", ratio("revenue", "event_revenue"))
        .drop("booth_revenue", "event_revenue")
    )
