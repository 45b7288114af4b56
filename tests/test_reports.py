"""Tests for report business rules, using small inputs and hand-calculated expected results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from revtally import policy
from revtally.plans import accounts, forecast
from revtally.plans.bookings import commission_tiered_register, commission_true_ups
from revtally.reports import (
    activity,
    bookings,
    commission,
    deals,
    quota,
    reconciliation,
)
from revtally.reports.discrepancies import CAUSES
from revtally.reports.waterfall import build_pipeline_waterfall
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_df

AS_OF = date(2024, 12, 2)


def make_won_deal(rep_id: str, booking_date: str, value, **overrides) -> dict:
    booking = {
        "booking_date": booking_date,
        "booking_value": value,
        "booking_status": policy.CLOSED_WON,
    }
    return {"rep_id": rep_id, **booking, **overrides}


def make_quota_df(spark, *rows: tuple):
    return make_df(
        spark, "commission_quota", [(rep, "", "", *fields) for rep, *fields in rows]
    )


def test_ytd_resets_each_year_and_growth_spans_gaps_and_years(spark):
    won_deals = [
        make_won_deal("R1", "2023-11-03", 100),
        make_won_deal("R1", "2024-01-09", 80),
        make_won_deal("R1", "2024-04-01", 20),
    ]
    revised_quota_df = make_quota_df(
        spark, ("R1", "2024-01-31", 50), ("R1", "2024-01-31", 100)
    )

    monthly_df = bookings.monthly_bookings(
        make_df(spark, "revenue_bookings", won_deals), revised_quota_df
    )

    assert monthly_df.select(
        "ytd_bookings", "mom_growth_pct", "attainment_band"
    ).collect() == [
        (100, None, "Below Target"),
        (80, -20.0, "At Risk"),
        (100, -75.0, "Below Target"),
    ]


def test_commission_is_rounded_after_aggregation(spark):
    won_deals = [
        make_won_deal("R1", "2024-01-09", "0.10"),
        make_won_deal("R1", "2024-02-09", "0.10"),
    ]
    won_deals += [make_won_deal("R2", "2024-03-09", 118_500)]

    register_df = commission.build_tiered_register(
        make_df(spark, "revenue_bookings", won_deals)
    )

    commissions = register_df.select("commission_earned", "ytd_commission").collect()
    assert commissions == [(0, 0), (0, Decimal("0.01")), (14_220, 14_220)]


def test_average_attainment_rounds_half_up(spark):
    monthly_totals = {"2024-01-31": 4000, "2024-02-29": 5000, "2024-03-31": "3001.50"}
    bookings_df = make_df(
        spark,
        "revenue_bookings",
        [make_won_deal("R1", *item) for item in monthly_totals.items()],
    )
    quota_df = make_quota_df(spark, *[("R1", month, 3000) for month in monthly_totals])

    result_df = quota.find_consistent_reps(
        bookings_df, make_df(spark, "reps", [("R1",)]), quota_df, AS_OF
    )

    assert values(result_df, "rep_id", "avg_attainment_pct") == {"R1": 133.4}


def test_decline_window_is_configurable(spark):
    calls_by_rep = {"R1": [9, 8, 7, 6], "R2": [9, 8, 7, 7], "R3": [9, None, 7, 6]}
    rows = [
        (rep, "", "", date(2024, month, 1), calls_made)
        for rep, history in calls_by_rep.items()
        for month, calls_made in enumerate(history, 1)
    ]
    activity_df = make_df(spark, "rep_activity", rows)

    assert [
        row.rep_id for row in activity.find_declining_reps(activity_df).collect()
    ] == ["R1", "R2"]
    assert [
        row.rep_id
        for row in activity.find_declining_reps(activity_df, weeks=4).collect()
    ] == ["R1"]


def test_forecasts_sort_worst_first_and_negative_forecast_is_accurate(spark, data):
    amounts = [(100, 105), (100, 80), (-100, 50), (0, 5)]
    data.add(
        "forecasting_data",
        [{"cy_forecast": cy, "actual_bookings": actual} for cy, actual in amounts],
    )

    rows = forecast.forecast_variance(spark, data.path).collect()

    assert [
        (row.cy_variance_pct, row.forecast_accuracy.split()[0]) for row in rows
    ] == [
        (-150.0, "Accurate"),
        (-20.0, "Inaccurate"),
        (5.0, "Accurate"),
        (None, "Inaccurate"),
    ]


def test_strict_mode_includes_rows_dropped_by_null_comparisons(spark):
    sponsorship_df = make_df(spark, "sponsorship_export", [("A1",)])
    booked_df = make_df(spark, "booked_accounts", [("A1", "Acme", 900)])
    open_deals = [
        {"deal_id": 1, "account_id": "A1", "booking_status": "Open"},
        {"deal_id": 2},
    ]
    bookings_df = make_df(spark, "revenue_bookings", open_deals)
    undated_activity_df = make_df(spark, "activity_log", [(1, "A1")])

    assert reconciliation.reconcile(sponsorship_df, booked_df).isEmpty()
    assert deals.open_deal_health(bookings_df, undated_activity_df, AS_OF).isEmpty()
    strict_df = reconciliation.reconcile(sponsorship_df, booked_df, strict=True)
    assert values(strict_df, "account_id", "reconciliation_status") == {
        "A1": policy.REVENUE_MISSING
    }
    strict_df = deals.open_deal_health(
        bookings_df, undated_activity_df, AS_OF, strict=True
    )
    assert values(strict_df, "deal_id", "deal_health") == dict.fromkeys(
        [1, 2], policy.NO_ACTIVITY
    )


def test_variances_are_attributed_to_expected_causes(spark, data):
    # Account ID -> (sponsorship amounts, booked amounts, expected cause of the variance).
    cases = {
        "fine": ([7000], [7400], None),
        "twice": ([7000, 7000], [7000], "repeated_rows"),
        "old": ([7000], [], "retired_ids"),
        "new": ([], [7000], "retired_ids"),
        "refunded": ([7000], [7000, -2000], "credit_notes"),
        "netted": ([7000], [4500], "credit_notes"),
        "slipped": ([7000, 300_000], [10_000], "mistyped_amounts"),
        "fresh": ([7000, 4000], [7000], "timing"),
        "blank": ([7000, None], [9000], "missing_amounts"),
        "unbooked": ([25_000], [], "missing_rows"),
        "unsponsored": ([], [3000, 4000], "missing_rows"),
        "short": ([7000, 4000], [7000], "missing_rows"),
        "small slip": ([30_000], [300], "mistyped_amounts"),
        "nearly a slip": ([10_800], [800], "unexplained"),
        "odd": ([7000], [5123], "unexplained"),
    }
    for account, (sponsorship_amounts, booked_amounts, _) in cases.items():
        data.add(
            "sponsorship_export",
            [(account, "", "", "", amount) for amount in sponsorship_amounts],
        )
        data.add(
            "booked_accounts", [(account, "", amount) for amount in booked_amounts]
        )
    data.add("account_redirects", [("old", "between"), ("between", "new")])
    data.add(
        "revenue_bookings",
        [make_won_deal("R1", "2024-11-29", 4000, account_id="fresh")],
    )
    data.add(
        "revenue_bookings",
        [make_won_deal("R1", "2024-03-01", -2500, account_id="netted")],
    )

    discrepancies = accounts.explain_discrepancies(
        spark, data.path, as_of=AS_OF
    ).collect()

    expected_causes = {
        account: cause for account, (*_, cause) in cases.items() if cause
    }
    assert {row.account_id: row.main_cause for row in discrepancies} == expected_causes
    assert all(row[row.main_cause] == row.variance for row in discrepancies)


def test_cause_amounts_sum_to_each_material_variance(cramped, awkward):
    discrepancies = accounts.explain_discrepancies(cramped, awkward.path).collect()
    mismatched_df = accounts.reconcile_sources_all(cramped, awkward.path).filter(
        "account_id is not null and discrepancy_amount > 500"
    )

    assert all(
        sum(row[cause] for cause in CAUSES) == row.variance for row in discrepancies
    )
    assert_same_rows(
        [
            (row.account_id, abs(row.variance))
            for row in discrepancies
            if abs(row.variance) > 500
        ],
        mismatched_df.select("account_id", "discrepancy_amount"),
    )


def test_true_ups_reconcile_with_commission_register(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    paid_by_rep_month = Counter()
    for entry in commission_tiered_register(spark, data_dir).collect():
        paid_by_rep_month[entry.rep_id, entry.yr, entry.mn] += (
            entry.commission_earned or 0
        )

    true_ups = commission_true_ups(spark, data_dir).collect()

    assert true_ups
    for row in true_ups:
        payment = paid_by_rep_month[
            row.rep_id, row.booking_month.year, row.booking_month.month
        ]
        assert payment + row.adjustment == row.restated_commission
        assert row.register_correction + row.feed_effect == row.adjustment


def test_waterfall_compares_only_end_of_week_snapshots(spark):
    def make_update(
        update_id: int,
        deal_id: int,
        changed_at: str,
        value: int | None,
        status: str | None,
    ) -> dict:
        state = {
            "booking_value": value,
            "booking_status": status,
            "is_delete": status is None,
        }
        return {
            "update_id": update_id,
            "deal_id": deal_id,
            "changed_at": changed_at,
            **state,
        }

    open_state = {
        "booking_value": 50,
        "booking_status": "Open",
        "updated_at": "2024-01-08",
    }
    booking_rows = [
        make_won_deal("R1", "2024-01-08", 100, deal_id=1, created_date="2023-06-01"),
        make_won_deal("R1", "2024-01-07", 999, deal_id=2, created_date="2024-01-01"),
        {"deal_id": 3, "created_date": "2024-01-07", **open_state},
    ]
    update_rows = [
        make_update(1, 3, "2024-01-08", 777, "Open"),
        make_update(2, 3, "2024-01-15", 60, policy.CLOSED_LOST),
        make_update(3, 4, "2024-01-07T23:59", 5, "Open"),
        make_update(4, 4, "2024-01-09", 8, "Open"),
        make_update(5, 4, "2024-01-21", None, None),
    ]
    input_dfs = make_df(spark, "revenue_bookings", booking_rows), make_df(
        spark, "deal_updates", update_rows
    )

    waterfall_df = build_pipeline_waterfall(
        *input_dfs, date(2024, 1, 1), date(2024, 1, 22)
    )

    assert [row[1:] for row in sorted(waterfall_df.collect())] == [
        (100, 55, 0, 0, 0, 0, 155),
        (155, 0, 3, 100, 0, 0, 58),
        (58, 0, 0, 0, 50, 8, 0),
        (0, 0, 0, 0, 0, 0, 0),
    ]
