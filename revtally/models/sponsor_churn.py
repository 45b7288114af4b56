"""Sponsor churn model: the probability that a sponsor does not renew the following year."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions.arithmetic import coalesce_zero
from revtally.functions.csv_text import parse_yes_no
from revtally.functions.sales import count_contacts
from revtally.models.logistic import fit_probability, log1p_clipped
from revtally.session import run_concurrently
from revtally.storage.scratch import materialize

RECENT_DAYS = 90
MAX_INACTIVE_DAYS = 365


def predict_churn(
    sponsorships: DataFrame, activity_log: DataFrame, year: int, num_folds: int = 3
) -> DataFrame:
    """Return the `churned` label and predicted `churn_probability` for each sponsor in `year`.

    Features come from that year's contracts and the contacts logged up to year end. Predictions are
    out-of-fold: accounts are hashed into folds, each scored by a model trained on the other folds.
    """
    contracts = _build_contract_features(sponsorships, year)
    contacts = _build_contact_features(activity_log, year)
    accounts = materialize(
        contracts.join(contacts, "account_id", "left")
        .fillna({"days_silent": MAX_INACTIVE_DAYS})
        .fillna(0)
    )
    feature_cols = accounts.drop("account_id", "label").columns
    fold = F.pmod(F.hash("account_id"), num_folds)
    fit_tasks = [
        partial(fit_probability, accounts.filter(fold != i), feature_cols)
        for i in range(num_folds)
    ]
    probabilities = F.array(run_concurrently(accounts.sparkSession, *fit_tasks))
    return accounts.select(
        "account_id",
        F.col("label").alias("churned"),
        probabilities[fold].alias("churn_probability"),
    )


def _build_contract_features(sponsorships: DataFrame, year: int) -> DataFrame:
    event_name = F.trim("event_name")
    is_this_year = event_name.endswith(str(year))
    is_next_year = event_name.endswith(str(year + 1))
    has_speaking_session = parse_yes_no("speaking_session").cast("int")
    return (
        sponsorships.filter(F.isnotnull("account_id") & (is_this_year | is_next_year))
        .groupBy("account_id")
        .agg(
            F.bool_and(is_this_year).alias("label"),
            log1p_clipped(F.count_if(is_this_year)).alias("contracts"),
            log1p_clipped(
                F.sum(F.when(is_this_year, F.col("sponsorship_revenue")))
            ).alias("revenue"),
            log1p_clipped(
                F.max(F.when(is_this_year, F.col("consecutive_years")))
            ).alias("loyalty"),
            log1p_clipped(F.max(F.when(is_this_year, F.col("booth_size_sqft")))).alias(
                "booth"
            ),
            coalesce_zero(F.avg(F.when(is_this_year, has_speaking_session))).alias(
                "speaking_share"
            ),
        )
        .filter(F.col("contracts") > 0)
    )


def _build_contact_features(activity_log: DataFrame, year: int) -> DataFrame:
    cutoff_date = date(year + 1, 1, 1)
    activity_date = F.col("activity_date")
    is_recent = activity_date >= F.lit(cutoff_date - timedelta(days=RECENT_DAYS))
    days_inactive = F.least(
        F.datediff(F.lit(cutoff_date), F.max(activity_date)), F.lit(MAX_INACTIVE_DAYS)
    )
    return (
        activity_log.filter(activity_date < F.lit(cutoff_date))
        .groupBy("account_id")
        .agg(
            log1p_clipped(F.count("*")).alias("contacts"),
            log1p_clipped(count_contacts("meeting")).alias("meetings"),
            log1p_clipped(F.count_if(is_recent)).alias("recent_contacts"),
            days_inactive.alias("days_silent"),
        )
    )
