"""Test model accuracy on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from revtally.models import bookings_forecast, deal_wins, sponsor_churn, work_styles
from revtally.plans import predictions
from revtally.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.tables import make_df

DEAL_LABELS_SQL = """
    select deal_id, count(*) filter (booking_status = 'Closed Won') > 0,
        count(*) filter (booking_status = 'Closed Lost') > 0
    from revenue_bookings group by deal_id
    having count(*) filter (
        booking_status in ('Closed Won', 'Closed Lost') and booking_date < '2024-07-01') = 0"""
SPONSOR_LABELS_SQL = """
    select account_id, count(*) filter (trim(event_name, ' ') like '%2024') = 0
    from sponsorship_export where account_id is not null group by account_id
    having count(*) filter (trim(event_name, ' ') like '%2023') > 0"""


@pytest.fixture(scope="module")
def large(sample_root) -> str:
    return str(sample_root / "sf0.1")


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    """Return the ROC AUC: the probability that a positive scores higher than a negative."""
    ranks = pd.Series(scores).rank()
    num_positives = sum(labels)
    u_statistic = ranks[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / num_positives / (len(labels) - num_positives)


def test_win_scores_predict_held_out_outcomes(spark, large):
    scores = dict(predictions.deal_win_scores(spark, large).collect())

    label_by_deal = {
        deal: won
        for deal, won, lost in run_sql(large, DEAL_LABELS_SQL)[1]
        if won != lost
    }
    labels = list(label_by_deal.values())
    predicted = [scores[deal] for deal in label_by_deal]
    assert len(label_by_deal) >= 1000
    assert area_under_curve(labels, predicted) >= 0.65
    assert np.mean(predicted) == pytest.approx(np.mean(labels), abs=0.08)


def test_all_open_deals_are_scored_without_label_leakage(spark, awkward):
    deals_df = read_table(spark, awkward.path, "revenue_bookings")
    cutoff = date(2024, 7, 1)
    before_cutoff = F.col("booking_date") < F.lit(cutoff)
    outcome_cols = ("booking_status", "stage", "booking_date", "updated_at")
    masked_df = deals_df.withColumns(
        {name: F.when(before_cutoff, F.col(name)) for name in outcome_cols}
    )

    scores = dict(deal_wins.predict_win_probability(deals_df, cutoff).collect())

    assert scores.keys() == {
        deal for deal, *_ in run_sql(awkward.path, DEAL_LABELS_SQL)[1]
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores == dict(
        deal_wins.predict_win_probability(masked_df, cutoff).collect()
    )


def test_churn_scores_separate_churned_from_retained_sponsors(spark, large):
    scores_pdf = predictions.sponsor_churn_scores(spark, large).toPandas()

    assert (
        area_under_curve(list(scores_pdf.churned), list(scores_pdf.churn_probability))
        >= 0.62
    )
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.05
    )


def test_churn_score_is_independent_of_own_label(spark, awkward):
    contracts_df, log_df = read_tables(
        spark, awkward.path, "sponsorship_export", "activity_log"
    )
    unrenewed_df = contracts_df.where(
        "(account_id = 'A0' and event_name like '%2024%') is not true"
    )

    before_df, after_df = (
        sponsor_churn.predict_churn(df, log_df, 2023)
        for df in (contracts_df, unrenewed_df)
    )

    scored_df = before_df.where("churn_probability between 0 and 1").select(
        "account_id", "churned"
    )
    assert_same_rows(scored_df, run_sql(awkward.path, SPONSOR_LABELS_SQL)[1])
    retained_row, churned_row = (
        df.where("account_id = 'A0'").first() for df in (before_df, after_df)
    )
    assert (retained_row.churned, churned_row.churned) == (False, True)
    assert retained_row.churn_probability == churned_row.churn_probability


def test_forecast_beats_naive_baseline_without_leakage(spark, large):
    forecast_df = predictions.rep_bookings_forecast(spark, large)
    forecast_pdf = forecast_df.toPandas().set_index("rep_id").astype(float)
    mae = (
        forecast_pdf[["forecast", "naive"]]
        .sub(forecast_pdf.actual, axis="index")
        .abs()
        .mean()
    )

    assert (forecast_pdf.forecast >= 0).all()
    assert mae.forecast <= 0.9 * mae.naive
    history_df = read_table(spark, large, "revenue_bookings").where(
        "booking_date < '2024-11-01'"
    )
    backtest_df = bookings_forecast.forecast_next_month(history_df, date(2024, 11, 1))
    assert values(backtest_df, "rep_id", "forecast") == values(
        forecast_df, "rep_id", "forecast"
    )


def test_forecast_covers_reps_with_a_recent_win(spark, awkward):
    _, expected = run_sql(
        awkward.path,
        """select rep_id,
            coalesce(sum(booking_value) filter (last_day(booking_date) = '2024-10-31'), 0),
            coalesce(sum(booking_value) filter (last_day(booking_date) = '2024-11-30'), 0)
        from revenue_bookings where booking_status = 'Closed Won' and rep_id is not null
        group by rep_id having bool_or(booking_date between '2024-05-01' and '2024-10-31')""",
    )

    forecast_df = predictions.rep_bookings_forecast(spark, awkward.path)
    assert_same_rows(forecast_df.where("forecast >= 0").drop("forecast"), expected)


def test_segments_are_compact_ordered_and_deterministic(spark, cramped, large):
    segments_df = predictions.rep_work_segments(spark, large)
    reps_pdf = segments_df.toPandas()
    features = reps_pdf[list(work_styles.AVERAGE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(reps_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(reps_pdf)), reps_pdf.segment - 1]

    assert list(centroids.sort_values("avg_calls").index) == [1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.45 * (scaled_features.to_numpy() ** 2).sum()
    assert_same_rows(predictions.rep_work_segments(cramped, large), segments_df)


@pytest.mark.parametrize("calls", [[5], [5, 5, 9], [1] * 40 + [2, 3, 400]])
def test_low_cardinality_input_yields_one_segment_per_distinct_value(spark, calls):
    rows = [
        (f"R{rep}", "", "", None, num_calls, 1, 1, 1)
        for rep, num_calls in enumerate([*calls, 501])
    ]

    segments_df = work_styles.segment_reps(make_df(spark, "rep_activity", rows))

    expected = {
        num_calls: segment for segment, num_calls in enumerate(sorted(set(calls)), 1)
    }
    assert values(segments_df, "avg_calls", "segment") == expected
