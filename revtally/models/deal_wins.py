"""Deal win probability model, using only features available when a deal is created."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtally.functions.arithmetic import coalesce_zero
from revtally.functions.sales import is_closed, is_won
from revtally.models.logistic import fit_probability, log1p_clipped
from revtally.operators.joins import salted_lookup_join
from revtally.operators.versions import get_max_row_per_key
from revtally.storage.scratch import materialize, materialize_with_metrics

# Grouping keys for each historical win rate feature.
WIN_RATE_FEATURE_KEYS = {
    "market_record": ["product_type", "region"],
    "rep_record": ["rep_id"],
    "account_record": ["account_id"],
}
# Smoothing strength: each group's win rate is blended with this many deals at the global rate.
PRIOR_DEALS = 15


def predict_win_probability(bookings: DataFrame, trained_before: date) -> DataFrame:
    """Train on deals closed before `trained_before` and predict `win_probability` for the rest.

    The features are the deal size and the historical win rates of its market, rep and account.
    """
    is_labeled = is_closed() & (F.col("booking_date") < F.lit(trained_before))
    deal_versions = bookings.select(
        "deal_id",
        F.when(is_labeled, is_won()).alias("label"),
        "rep_id",
        "account_id",
        "product_type",
        "region",
        "booking_value",
    )
    deals, metrics = materialize_with_metrics(
        get_max_row_per_key(deal_versions, ["deal_id"], ["label"]),
        win_rate=coalesce_zero(F.avg(F.col("label").cast("int"))),
    )
    feature_cols = ["size", *WIN_RATE_FEATURE_KEYS]
    features = deals.withColumn("size", log1p_clipped("booking_value"))
    for feature_name, key_cols in WIN_RATE_FEATURE_KEYS.items():
        features = _with_win_rate_feature(
            features, deals, feature_name, key_cols, metrics["win_rate"]
        )
    features = materialize(features.select("deal_id", "label", *feature_cols))
    probability = fit_probability(features.dropna(subset="label"), feature_cols)
    unlabeled = features.filter(F.isnull("label"))
    return unlabeled.select("deal_id", probability.alias("win_probability"))


def _with_win_rate_feature(
    df: DataFrame,
    deals: DataFrame,
    feature_name: str,
    key_cols: list[str],
    global_win_rate: float,
) -> DataFrame:
    """Add a leave-one-out target encoding: the key's smoothed win rate minus the global rate."""
    group_stats = (
        deals.dropna(subset=["label", *key_cols])
        .groupBy(key_cols)
        .agg(F.count("*").alias("decided"), F.count_if("label").alias("won"))
    )
    other_deals = F.col("decided") - F.isnotnull("label").cast("int")
    other_wins = F.col("won") - coalesce_zero(F.col("label").cast("int"))
    excess_win_rate = (other_wins - other_deals * global_win_rate) / (
        other_deals + PRIOR_DEALS
    )
    with_stats = salted_lookup_join(
        df, materialize(group_stats), key_cols, source=deals
    )
    return with_stats.withColumn(feature_name, coalesce_zero(excess_win_rate)).drop(
        "decided", "won"
    )
