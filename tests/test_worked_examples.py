"""Test each job's business rules on small boundary-case inputs against hand-calculated results.

All rows and CSV lines are synthetic test data.
"""

from datetime import date
from decimal import Decimal
from typing import NamedTuple

import pytest

from revtally.plans.catalog import JOBS
from revtally.policy import CLOSED_LOST, CLOSED_WON
from revtally.sources import layouts
from tests.support.compare import assert_same_rows
from tests.support.side_by_side import submit_test_cases
from tests.support.tables import DataFolder

LARGE = "Large variance - investigate"
MINOR = "Minor variance - review"
NO_SPONSOR = "Missing in sponsorship export"
NOT_BOOKED = "Missing in bookings system"
ALERT = "ALERT: >5% row change - investigate"
WARNING = "WARNING: >1% row change - review"


class Example(NamedTuple):
    """Test case with input rows by table, the output columns to compare and the expected rows.

    The special `files` key in `tables` holds argument tuples for `DataFolder.deliver`.
    """

    tables: dict[str, list]
    columns: str
    rows: list[tuple]


def make_rows(columns: str, *rows: tuple, **constant_columns) -> list[dict]:
    return [dict(zip(columns.split(), row)) | constant_columns for row in rows]


def make_wins_input(*rows: tuple, by: str = "rep_id") -> dict:
    columns = f"{by} booking_date booking_value"
    return {
        "revenue_bookings": make_rows(
            columns, *rows, booking_status=CLOSED_WON, deal_id=1
        )
    }


def make_quotas_input(*rows: tuple) -> dict:
    columns = "rep_id quota_month monthly_quota actual_bookings commission_rate"
    return {"commission_quota": make_rows(columns, *rows)}


def make_contacts_input(*rows: tuple) -> dict:
    columns = "activity_id account_id rep_id activity_date activity_type"
    return {"activity_log": make_rows(columns, *rows)}


def make_revenue_inputs(
    sponsorship_rows: list[tuple], booked_rows: list[tuple]
) -> dict:
    return {
        "sponsorship_export": make_rows(
            "account_id sponsorship_revenue account_name", *sponsorship_rows
        ),
        "booked_accounts": make_rows(
            "account_id booked_revenue account_name", *booked_rows
        ),
    }


def make_deal_line(
    account: str, region: str, close_date: str, amount, status: str = CLOSED_WON
) -> str:
    return f"1,{account},R1,,,{region},,{close_date},{amount},{status},,"


WEEKLY_ACTIVITY_INPUTS = {
    "rep_activity": make_rows(
        "rep_id manager_name week_start_date calls_made deals_closed booking_value",
        ("R1", "Mo", "2024-10-28", 100, 1, 200),
        ("R1", "Mo", "2024-11-04", 35, 3, 150),
        ("R1", "Mo", "2024-11-04", 35, 3, 150),
        ("R1", "Mo", "2024-11-25", 40, 6, 0),
        ("R2", "Mo", "2024-11-04", 0, 1, 300),
        ("R3", " Al", "2024-11-04", 64, 2, None),
    )
}
FORECAST_INPUTS = {
    "forecasting_data": make_rows(
        "rep_id forecast_month cy_forecast fb_forecast actual_bookings",
        ("R1", "2023-12-31", 100, 0, 50),
        ("R1", "2024-01-31", 100, 40, 80),
        ("R1", "2024-01-31", 100, 40, 80),
        ("R1", "2024-03-31", 0, None, 10),
        ("R1", None, None, None, 7),
        manager_name="Mo",
    )
}
RECONCILIATION_INPUTS = make_revenue_inputs(
    [
        ("A", 1500),
        ("B", "1500.01"),
        ("C", 11_000),
        ("D", 6000),
        ("D", 6000),
        ("E", 1),
        ("G", None),
    ],
    [("A", 1000), ("B", 1000), ("C", 1000), ("D", 1000), ("F", 1), ("G", 900)],
)
STALENESS_INPUTS = make_contacts_input(
    (1, "A30", "R1", "2024-11-02"),
    (2, "A31", "R1", "2024-11-01"),
    (3, "A60", "R1", "2024-10-03"),
    (4, "A61", "R1", "2024-10-02"),
)
# Deal 1's latest version is won, deal 2 is duplicated, and deal 3 is one day past the
# age cutoff for live deals.
DEAL_VERSION_INPUTS = {
    "revenue_bookings": make_rows(
        "deal_id updated_at booking_status stage created_date booking_date booking_value",
        (1, "2024-10-05", "Open", "Proposal", "2024-10-01", None, 400),
        *[(1, "2024-10-20", CLOSED_WON, "Signed", "2024-10-01", "2024-10-20", 400)] * 2,
        *[(2, "2024-10-05", "Open", "Proposal", "2024-09-03", None, 600)] * 2,
        (3, "2024-10-05", "Open", "Proposal", "2024-09-02", None, 5000),
        *[(4, "2024-10-05", CLOSED_LOST, "Qualified", "2024-09-02", "2024-10-05", 70)]
        * 2,
        rep_id="R1",
    )
}
MANAGER_HISTORY_INPUTS = {
    "rep_activity": make_rows(
        "week_start_date manager_name",
        ("2024-01-01", " Mo"),
        ("2024-01-15", "Mo"),
        ("2024-02-05", "Mo"),
        ("2024-02-05", "Al"),
        ("2024-03-04", "Mo"),
        rep_id="R1",
    )
}
DEAL_FILE = (
    layouts.REVENUE_BOOKINGS,
    "2024-04-01",
    [make_deal_line("A", " NA", "2024-03-31", 10)] * 2
    + [
        make_deal_line("A", "NA", "2024-04-01", -5),
        make_deal_line("A", "", "2024-04-01", ""),
    ]
    + [
        make_deal_line("A", "NA", "", 99),
        make_deal_line("A", "NA", "2024-04-01", 99, "closed won"),
    ]
    + [make_deal_line("A", "NA", "2024-04-01", 99) + "Test", "broken"],
)
SPONSOR_FILE = (
    layouts.SPONSORSHIP_EXPORT,
    "2024-01-01",
    ['A," Acme, ""A""",,,614,-1, YES,,,', ",,,,,,maybe,,,"],
)

EXAMPLES = {
    "kpi_weekly_rollup": Example(
        WEEKLY_ACTIVITY_INPUTS,
        "rep_id total_calls call_to_close_pct performance_band",
        [
            ("R1", 70, 8.57, "On Track"),
            ("R1", 40, 15.0, "High Performer"),
            ("R2", 0, None, "Needs Support"),
            ("R3", 64, 3.13, "Needs Support"),
        ],
    ),
    "kpi_weekly_short": Example(
        WEEKLY_ACTIVITY_INPUTS,
        "total_calls call_to_close_pct",
        [(70, 8.57), (40, 15.0), (0, None), (64, 3.13)],
    ),
    "kpi_team_rank": Example(
        WEEKLY_ACTIVITY_INPUTS,
        "rep_id team_rank org_rank pct_of_team_bookings",
        [("R1", 1, 1, 50.0), ("R2", 1, 1, 50.0), ("R3", 1, 3, None)],
    ),
    "kpi_wow_trend": Example(
        WEEKLY_ACTIVITY_INPUTS,
        "calls calls_wow_delta value_wow_growth_pct activity_flag",
        [(70, -30, 50.0, "Normal"), (40, -30, -100.0, "Activity Drop - Review")]
        + [(calls, None, None, "Normal") for calls in (100, 0, 64)],
    ),
    "rollup_rep_week": Example(
        WEEKLY_ACTIVITY_INPUTS,
        "manager_name total_calls total_meetings revenue",
        [("Mo", 100, 0, 200), ("Mo", 70, 0, 300), ("Mo", 40, 0, 0), ("Mo", 0, 0, 300)]
        + [("Al", 64, 0, 0)],
    ),
    "activity_close_ratios": Example(
        WEEKLY_ACTIVITY_INPUTS,
        "call_to_close_ratio",
        [(0.01,), (3 / 35,), (3 / 35,), (0.15,), (None,), (1 / 32,)],
    ),
    "weekly_dashboard": Example(
        WEEKLY_ACTIVITY_INPUTS
        | make_quotas_input(("R1", "2024-11-30", 800), ("R1", "2024-11-30", 900)),
        "total_calls quota attainment_pct",
        [
            (70, 900, 33.3),
            (40, 900, 0.0),
            (100, None, None),
            (0, None, None),
            (64, None, None),
        ],
    ),
    "activity_quota_join": Example(
        WEEKLY_ACTIVITY_INPUTS
        | make_quotas_input(
            ("R1", "2024-10-31", 5), ("R1", "2024-11-15", 8), ("R1", "2024-11-30", 9)
        ),
        "rep_id total_calls quota_months total_quota matched",
        [
            ("R1", 210, 2, 14, True),
            ("R2", 0, 0, None, False),
            ("R3", 64, 0, None, False),
        ],
    ),
    "missing_activity_weeks": Example(
        WEEKLY_ACTIVITY_INPUTS
        | make_contacts_input(
            *[(day, "A", "R1", f"2024-11-{day}") for day in (10, 11, 11, 24, 25)]
        ),
        "rep_id first_week last_week weeks_missing logged_activities",
        [("R1", "2024-11-11", "2024-11-18", 2, 2)],
    ),
    "underreported_weeks": Example(
        WEEKLY_ACTIVITY_INPUTS
        | make_contacts_input(
            *[(day, "A", "R2", f"2024-11-{day}", "call") for day in (10, 10, 11)]
        ),
        "rep_id week_start calls_made unreported_contacts",
        [("R2", "2024-11-04", 0, 1)],
    ),
    "tracking_failure_alerts": Example(
        make_contacts_input(
            *[
                (activity_id, "A", "R1", "2024-01-07", " Call")
                for activity_id in (1, 1, 2, 3, 4)
            ],
            (5, "A", "R1", "2024-01-29", "call"),
            (6, "A", "R1", "2024-02-05", "demo"),
        ),
        "activity_type activities baseline alert",
        [("call", 4, None, False), *[("call", 0, None, False)] * 3]
        + [("call", 1, 1.0, False), ("call", 0, 0.25, True), ("demo", 1, None, False)],
    ),
    "stream_weekly_activity": Example(
        make_contacts_input(
            *[(1, "A", "R1", "2024-01-07", "call")] * 2,
            (2, "A", "R1", "2024-01-01", "Meeting"),
            (3, None, "R1", "2024-01-08", "meeting"),
        ),
        "week_start_date activities calls meetings accounts",
        [("2024-01-01", 2, 1, 0, 1), ("2024-01-08", 1, 0, 1, 0)],
    ),
    "bookings_cohort": Example(
        {
            "revenue_bookings": make_rows(
                "created_date booking_date booking_status",
                *[
                    ("2024-01-01", day, CLOSED_WON)
                    for day in ("2024-01-31", "2024-02-01", "2024-03-31")
                ],
                *[
                    ("2024-01-01", day, CLOSED_WON)
                    for day in ("2024-04-01", "2023-12-31", None)
                ],
                ("2024-01-31", "2024-02-01", CLOSED_LOST),
                (None, "2024-02-01", CLOSED_WON),
            )
        },
        "*",
        [
            (2024, 1, 7, 2, 3, 4, 6, 48.2, 85.71),
            (None, None, 1, 0, 0, 0, 1, None, 100.0),
        ],
    ),
    "quiet_reps": Example(
        make_wins_input(
            ("early", "2024-06-30"),
            ("first", "2024-07-01"),
            ("last", "2024-09-30", -1),
            ("last", "2025-01-01"),
            ("busy", "2024-09-30"),
            ("busy", "2024-12-31"),
            ("gone", "2024-08-01"),
            (None, "2024-10-01"),
        )
        | {"reps": [("early",), ("first",), ("last",), ("busy",)]},
        "rep_id",
        [("first",), ("last",)],
    ),
    "bookings_team_share": Example(
        make_wins_input(
            ("Mo", "R1", "2024-01-01", 10),
            ("Mo", "R2", "2024-12-31", 20),
            ("Mo", "R2", "2023-12-31", 99),
            ("Al", "R2", "2024-06-01", 10),
            by="manager_name rep_id",
        ),
        "rep_id team_total pct_of_team pct_of_org team_rank",
        [
            ("R1", 30, 33.33, 25.0, 2),
            ("R2", 30, 66.67, 50.0, 1),
            ("R2", 10, 100.0, 25.0, 1),
        ],
    ),
    "rollup_region_quarter": Example(
        make_wins_input(
            *[("NA", "2024-03-31", 10)] * 2,
            ("NA", "2024-01-01", None),
            ("NA", "2023-03-31", -5),
            (None, None, None),
            by="region",
        ),
        "*",
        [
            ("NA", 2024, 1, 20, 3, 10),
            ("NA", 2023, 1, -5, 1, -5),
            (None, None, None, None, 1, None),
        ],
    ),
    "org_subtotals": Example(
        make_wins_input(
            ("NA", "A", "2024-01-01", 10),
            (None, "A", "2024-03-31", 30),
            by="region account_id",
        ),
        "level region won_value accounts pct_of_parent",
        [
            ("org", None, 40, 1, None),
            ("region", "NA", 10, 1, 25.0),
            ("region", None, 30, 1, 75.0),
        ]
        + [(level, "NA", 10, 1, 100.0) for level in ("manager", "rep")]
        + [(level, None, 30, 1, 100.0) for level in ("manager", "rep")],
    ),
    "quota_streaks": Example(
        make_wins_input(
            *[
                (rep, day, 10)
                for rep in "AB"
                for day in ("2023-12-01", "2024-01-09", "2024-02-29")
            ]
        )
        | make_quotas_input(
            *[
                (rep, month, 10)
                for rep in "AB"
                for month in ("2023-12-31", "2024-02-29")
            ],
            ("A", "2024-01-31", 9),
            ("B", "2024-01-31", 0),
        ),
        "*",
        [("A", "2023-12-01", "2024-02-01", 3, 30, 29)],
    ),
    "quota_coverage": Example(
        DEAL_VERSION_INPUTS | make_quotas_input(("R1", "2024-10-31", 1000)),
        "won_value live_value remaining coverage_pct coverage",
        [(400, 600, 600, 100.0, "Thinly covered")],
    ),
    "open_deal_health": Example(
        DEAL_VERSION_INPUTS, "deal_id booking_value", [(2, 600), (3, 5000)]
    ),
    "stage_funnel": Example(
        DEAL_VERSION_INPUTS,
        "stage_order reached lost lost_value",
        [(1, 2, 0, 0), (2, 2, 1, 70), *[(stage, 1, 0, 0) for stage in (3, 4, 5, 6)]],
    ),
    "quarter_outlook_by_manager": Example(
        DEAL_VERSION_INPUTS, "*", [(None, 800, 3, 1600, 800.0, 1600.0)]
    ),
    "check_unique_keys": Example(
        DEAL_VERSION_INPUTS,
        "key_id row_count versions kind",
        [("1", 3, 2, "conflicting"), ("2", 2, 1, "repeated"), ("4", 2, 1, "repeated")],
    ),
    "open_deal_snapshots": Example(
        DEAL_VERSION_INPUTS,
        "month_end open_deals open_value over_30d over_60d over_90d",
        [
            ("2024-09-30", 5, 6340, 0, 0, 0),
            ("2024-10-31", 4, 6600, 3, 0, 0),
            ("2024-11-30", 4, 6600, 4, 3, 0),
        ],
    ),
    "rep_scorecard": Example(
        {
            **DEAL_VERSION_INPUTS,
            **WEEKLY_ACTIVITY_INPUTS,
            **FORECAST_INPUTS,
            "reps": [("R1",), ("X",)],
        }
        | make_quotas_input(("R1", "2024-01-31", 1600)),
        "*",
        [
            ("R1", None, 210, 2, 2, 800, 50.0, 1600, 50.0, 25.0),
            ("X", None, 0, 0, 0, 0, None, 0, None, None),
        ],
    ),
    "stale_open_deals": Example(
        STALENESS_INPUTS
        | {
            "revenue_bookings": make_rows(
                "account_id",
                ("A30",),
                ("A31",),
                ("A60",),
                ("A61",),
                (None,),
                booking_status="Open",
            )
        },
        "days_since_activity deal_health",
        [(days, "Stale 30-60 days - needs follow-up") for days in (31, 60)]
        + [
            (61, "Stale >60 days - likely lost"),
            (None, "No activity recorded - at risk"),
        ],
    ),
    "stream_account_staleness": Example(
        STALENESS_INPUTS,
        "days_since_activity health",
        [(days, "Stale 30-60 days - needs follow-up") for days in (31, 60)]
        + [(30, "Active"), (61, "Stale >60 days - likely lost")],
    ),
    "deal_touch_counts": Example(
        make_contacts_input(
            *[
                (day, "A", "R1", f"2024-01-{day}", "meeting")
                for day in (10, 11, 11, 20, 21)
            ]
        )
        | make_wins_input(
            ("A", "2024-01-11", "2024-01-20"),
            ("A", "2024-01-21", "2024-01-10"),
            by="account_id created_date",
        ),
        "touches meetings proposals last_touch_date",
        [(2, 2, 0, "2024-01-20"), (0, 0, 0, None)],
    ),
    "deal_value_outliers": Example(
        make_wins_input(
            *[("R1", None, value) for value in (1, 2, 9, 9, 10, 11, 11, 18, 19)]
        ),
        "booking_value median_value median_deviation side",
        [(1, 10, 1, "low"), (19, 10, 1, "high")],
    ),
    "stage_transitions": Example(
        {
            "deal_updates": make_rows(
                "update_id deal_id stage changed_at",
                (1, 1, "A", "2024-01-01"),
                (2, 1, "A", "2024-01-02"),
                (3, 1, "B", "2024-01-03T12:00"),
                (4, 1, "A", "2024-01-04"),
                *[(5, 1, "B", "2024-01-05")] * 2,
                is_delete=False,
            )
        },
        "*",
        [("A", "B", 2, 1, 1.75, 1.75, 1.0), ("B", "A", 1, 1, 0.5, 0.5, 1.0)],
    ),
    "merge_deal_updates": Example(
        DEAL_VERSION_INPUTS
        | {
            "deal_updates": make_rows(
                "update_id deal_id is_delete changed_at booking_value",
                (1, 1, False, "2024-10-20", 1),
                (2, 2, True, "2024-10-06"),
                (3, 3, True, "2024-10-06"),
                (4, 3, False, "2024-10-06", None),
                (5, 9, False, "2020-01-01", 5),
            )
        },
        "deal_id booking_value origin",
        [(1, 400, "kept"), (3, None, "updated"), (4, 70, "kept"), (9, 5, "inserted")],
    ),
    "commission_from_rate": Example(
        make_quotas_input(
            *[
                ("R1", "2024-01-31", 1000, actual, "0.075")
                for actual in (949, 950, 1060)
            ]
        ),
        "attainment_pct commission_earned status",
        [
            (94.9, 71.18, "Below Quota"),
            (95.0, 71.25, "On Track"),
            (106.0, 79.5, "Overachieved"),
        ],
    ),
    "commission_rule_gap": Example(
        make_wins_input(("R1", "2024-01-31", 20_000), ("R1", "2024-02-01", 19_999))
        | make_quotas_input(
            ("R1", "2024-01-31", 0, 0, "0.05"), ("R1", "2024-01-31", 0, 0, 8)
        ),
        "tiered flat gap ytd_gap",
        [(1200, 1000, 200, 200), (799.96, None, None, 200)],
    ),
    # The commission register paid 9% on both duplicate rows of deal 1, and 4% on deal 2
    # under a different spelling of the rep's name.
    "commission_true_ups": Example(
        {
            "revenue_bookings": make_rows(
                "deal_id rep_name booking_value",
                *[(1, "Ada", 30_000)] * 2,
                (2, "ADA", 10_000),
                rep_id="R1",
                booking_date="2024-01-05",
                booking_status=CLOSED_WON,
            ),
            "deal_updates": [
                (
                    1,
                    2,
                    False,
                    "A",
                    "R1",
                    "2024-01-05",
                    20_000,
                    CLOSED_WON,
                    "",
                    "2024-02-01",
                )
            ],
        },
        "paid_commission register_correction feed_effect adjustment restated_commission",
        [(5800, -3400, 2100, -1300, 4500)],
    ),
    "bookings_three_way_tieout": Example(
        FORECAST_INPUTS
        | make_wins_input(
            ("R1", "2023-12-05", 500),
            ("R1", "2024-01-05", 581),
            ("R2", "2024-01-05", 600),
        )
        | make_quotas_input(("R2", "2024-01-31", 0, 10_001)),
        "rep_id in_forecast spread status odd_source",
        [("R1", 80, 581, MINOR, "deals"), ("R2", None, 10_001, LARGE, None)],
    ),
    "stage_row_counts": Example(
        make_wins_input(
            *[("R2", None, 1_000_000)] * 94,
            *[("R1", "2024-01-05", 0)] * 5,
            ("R2", None, -1),
        )
        | make_quotas_input(*[("R1", "2024-01-31")] * 2),
        "row_count delta_pct validation_status",
        [
            (100, None, "Source stage"),
            (105, 5.0, WARNING),
            (104, -0.95, "OK"),
            (104, 0.0, "OK"),
        ],
    ),
    "route_unmatched_deals": Example(
        make_wins_input(
            ("R1", "2024-01-31", 1), ("R1", "2024-02-01", 2), (None, "2024-01-05", 3)
        )
        | make_quotas_input(
            ("R1", "2024-01-15", 7), ("R1", "2024-01-31", 8), (None, "2024-01-31", 9)
        ),
        "route booking_value monthly_quota",
        [
            ("matched", 1, 8),
            ("no_quota", 2, None),
            ("no_quota", 3, None),
            ("no_bookings", None, 9),
        ],
    ),
    "actuals_month_over_month": Example(
        FORECAST_INPUTS,
        "forecast_month amount mom_revenue_change running_ytd_bookings",
        [
            ("2023-12-31", 50, None, 50),
            ("2024-01-31", 80, 30, 80),
            ("2024-03-31", 10, -70, 90),
        ],
    ),
    "rollup_manager_month": Example(
        FORECAST_INPUTS,
        "cy_forecast actual_bookings avg_attainment",
        [(100, 50, 0.5), (200, 160, 0.8), (0, 10, None), (None, 7, None)],
    ),
    "forecast_ratios": Example(
        FORECAST_INPUTS,
        "attainment_ratio cy_variance cy_variance_ratio",
        [
            (0.5, -50, -0.5),
            *[(0.8, -20, -0.2)] * 2,
            (None, 10, None),
            (None, None, None),
        ],
    ),
    "forecast_variance_short": Example(
        FORECAST_INPUTS,
        "cy_variance_pct fb_variance_pct",
        [(-50.0, None), *[(-20.0, 100.0)] * 2, *[(None, None)] * 2],
    ),
    "forecast_bias_fit": Example(
        FORECAST_INPUTS,
        "kind points slope rmse",
        [("cy", 3, 0.7, 1100**0.5), ("fb", 2, 2.0, 40.0)],
    ),
    "reconcile_sources": Example(
        RECONCILIATION_INPUTS,
        "account_id discrepancy_amount reconciliation_status",
        [("B", 500.01, MINOR), ("C", 10_000, MINOR), ("D", 11_000, LARGE)]
        + [("E", 1, NOT_BOOKED), ("F", 1, NO_SPONSOR)],
    ),
    "reconcile_matched": Example(
        RECONCILIATION_INPUTS,
        "account_id discrepancy",
        [("B", 500.01), ("C", 10_000), ("D", 11_000)],
    ),
    **dict.fromkeys(
        ("reconcile_sources_all", "stream_reconciliation"),
        Example(
            RECONCILIATION_INPUTS,
            "account_id reconciliation_status",
            [("A", "Reconciled"), ("B", MINOR), ("C", MINOR), ("D", LARGE)]
            + [("E", NOT_BOOKED), ("F", NO_SPONSOR), ("G", "Revenue missing")],
        ),
    ),
    "reconcile_resolved_accounts": Example(
        make_revenue_inputs([("A", 700), ("B", 300), ("L", 5)], [("C", 1500)])
        | {
            "account_redirects": [
                ("A", "X"),
                ("A", "B", "2024-01-01"),
                ("B", "C"),
                ("L", "L"),
            ]
        },
        "*",
        [("C", 3, 1000, 1500, "Reconciled"), ("L", 1, 5, None, NOT_BOOKED)],
    ),
    "resolve_deprecated_accounts": Example(
        {
            "account_redirects": [
                ("A", "B"),
                ("A", "C"),
                ("C", "D"),
                ("D",),
                ("K", "L"),
                ("L", "L"),
            ]
        },
        "*",
        [("A", "D", 2, "resolved"), ("C", "D", 1, "resolved")]
        + [(account, None, None, "loop") for account in "KL"],
    ),
    "match_orphan_accounts": Example(
        make_revenue_inputs(
            [("S", 1, " ACME"), ("both", 1, "acme")],
            [("two", 1, "acme x"), ("three", 1, "acme xy"), ("both", 1, "acme")],
        ),
        "*",
        [("S", "two", "acme", "acme x", 2)],
    ),
    "inner_join_loss_audit": Example(
        make_revenue_inputs(
            [("A", 1), ("A", 1), ("B", None), ("a", 3), ("a", 4), (None, 9)],
            [("A",), ("A",)],
        )
        | {"account_redirects": [("A", "Z"), ("B", "Z")]},
        "fate row_count accounts amount pct_of_rows",
        [("matched", 2, 1, 2, 33.33), ("deprecated_id", 1, 1, 0, 16.67)]
        + [("unknown_id", 2, 1, 7, 33.33), ("null_id", 1, 0, 9, 16.67)],
    ),
    "duplicate_account_clusters": Example(
        make_revenue_inputs(
            [("B", 1, "Café, Co."), ("D", 1, "Cafe Co"), ("E", 1, "-")],
            [("C", 1, "CAFÉCO")],
        )
        | {"account_redirects": [("C", "A")]},
        "*",
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1)],
    ),
    "account_quarter_movements": Example(
        make_wins_input(
            ("A", "2023-12-31", 1),
            ("A", "2024-01-01", 2),
            ("A", "2024-07-01", 4),
            by="account_id",
        ),
        "quarter_start movement value prev_value",
        [("2023-10-01", "new", 1, 0), ("2024-01-01", "retained", 2, 1)]
        + [("2024-04-01", "lapsed", 0, 2), ("2024-07-01", "reactivated", 4, 0)],
    ),
    "account_revenue_concentration": Example(
        make_wins_input(
            *[
                (account, "2024-01-01", amount)
                for account, amount in zip("ABCD", (40, 40, 20, 0))
            ],
            by="account_id",
        ),
        "account_id org_rank cumulative_value cumulative_share",
        [("A", 1, 80, 0.8), ("B", 1, 80, 0.8), ("C", 3, 100, 1.0)],
    ),
    "sponsor_renewals": Example(
        {
            "sponsorship_export": make_rows(
                "account_id event_name sponsorship_revenue",
                ("A", "Expo 2023", 100),
                ("B", "Expo 2023", 300),
                *[("A", " Expo 2024 ", 60)] * 2,
                ("C", "Expo 2024", 1),
                ("B", "expo 2024", 1),
            )
        },
        "*",
        [("Expo", 2023, 2, 1, 1, 400, 120, 50.0, 30.0)],
    ),
    "event_inventory_yield": Example(
        {
            "sponsorship_export": make_rows(
                "account_id sponsorship_level sponsorship_revenue booth_size_sqft speaking_session",
                *[("A", "Gold", 100, 20, " YES")] * 2,
                (None, " Gold ", 100, -5, "y"),
                ("A", " ", 100, 0, "No"),
                event_name="Expo",
            )
        },
        "*",
        [("Expo", "Gold", 3, 1, 300, 2, 2, 40, 5.0, 0.75)]
        + [("Expo", None, 1, 1, 100, 0, 0, 0, None, 0.25)],
    ),
    "management_chain_rollup": Example(
        make_wins_input(
            ("C", "2024-01-01", 5), ("B", "2024-01-01", 2), ("B", "2023-12-31", 9)
        )
        | {
            "reps": [
                ("A",),
                ("B", "", "A"),
                ("C", "", "B"),
                ("L", "", "L"),
                ("M", "", "L"),
            ]
        },
        "*",
        [("A", 0, "A", 3, 0, 7), ("B", 1, "A", 2, 2, 7), ("C", 2, "A", 1, 5, 5)]
        + [("L", None, None, 2, 0, 0), ("M", None, None, 1, 0, 0)],
    ),
    "rep_team_history": Example(
        MANAGER_HISTORY_INPUTS,
        "valid_from valid_to manager_name weeks_reported",
        [("2024-01-01", "2024-02-05", "Mo", 2), ("2024-02-05", "2024-03-04", "Al", 1)]
        + [("2024-03-04", None, "Mo", 1)],
    ),
    "credited_team_bookings": Example(
        MANAGER_HISTORY_INPUTS
        | make_wins_input(
            ("R1", "2023-12-31", 1), ("R1", "2024-02-04", 2), ("R1", "2024-02-05", 4)
        ),
        "manager_name month_start won_value",
        [(None, "2023-12-01", 1), ("Mo", "2024-02-01", 2), ("Al", "2024-02-01", 4)],
    ),
    "monthly_forecasting_file": Example(
        {
            "files": [
                (
                    layouts.FORECASTING_DATA,
                    "2024-01-01",
                    [
                        f"R1,,Mo,2024-01-31,{amounts},,,"
                        for amounts in ("100,90,50", "300,,300")
                    ]
                    + ["R1,,Mo,2024-01-31,,,10,,,"]
                    + [
                        "R2,, Mo ,2024-01-31,0,5,40,,,",
                        "R2,,Mo,2024-01-31,9,9,9,,,Deleted",
                    ],
                )
            ]
        },
        "level rep_id cy_forecast cy_variance fb_variance cy_variance_ratio avg_attainment",
        [("rep", "R1", 400, -40, 270, -0.1, 0.75), ("rep", "R2", 0, 40, 35, None, None)]
        + [("manager", None, 400, 0, 305, 0.0, 0.75)],
    ),
    "monthly_bookings_file": Example(
        {"files": [DEAL_FILE]},
        "booking_month amount deals mom_revenue_change running_ytd_bookings",
        [("2024-03-01", 20, 2, None, 20), ("2024-04-01", -5, 2, -25, 15)],
    ),
    "ingest_revenue_bookings": Example(
        {
            "files": [
                (
                    *DEAL_FILE[:2],
                    ['7,,,,,NA,2024-03-01,2024-02-28, ,Open,"a, ""b""",test'],
                )
            ]
        },
        "deal_id region amount booking_status deal_age_days",
        [("7", "NA", 0, "Open", -2)],
    ),
    "ingest_sponsorship_export": Example(
        {"files": [SPONSOR_FILE]},
        "account_name sponsorship_revenue booth_size_sqft speaking_session",
        [('Acme, "A"', 614, -1, True), (None, 0, 0, None)],
    ),
    "ingest_forecasting_data": Example(
        {
            "files": [
                (layouts.FORECASTING_DATA, "2024-02-01", ["R0,,,2024-02-29,1,1,1,,,"]),
                (
                    layouts.FORECASTING_DATA,
                    "2024-02-01",
                    ["R1,,,2024-02-29,-0.5,,2,,,"] * 2,
                ),
                (layouts.FORECASTING_DATA, "2023-02-01", ["R2,,,2023-02-29,1,1,1,,,"]),
            ]
        },
        "rep_id forecast_month cy_forecast fb_forecast",
        [("R1", "2024-02-29", -0.5, 0)] * 2,
    ),
    "exception_log": Example(
        {"files": [DEAL_FILE, SPONSOR_FILE]},
        "reason action",
        [
            ("malformed", "rejected"),
            ("test_or_deleted", "rejected"),
            ("missing_key", "flagged"),
        ]
        + [("out_of_range", "flagged")] * 2,
    ),
    "sponsorship_reconciliation_report": Example(
        {"files": [DEAL_FILE, SPONSOR_FILE]},
        "account_id booked_revenue discrepancy flag",
        [("A", 114, 500, "ok"), (None, None, None, "unmatched")],
    ),
    "quarterly_region_file": Example(
        {"files": [DEAL_FILE]},
        "*",
        [
            ("NA", 2024, 1, 20, 2, 10),
            ("NA", 2024, 2, -5, 1, -5),
            (None, 2024, 2, 0, 1, 0),
        ],
    ),
    "report_stage_counts": Example(
        {"files": [DEAL_FILE]},
        "row_count delta_pct validation_status",
        [
            (8, None, "Source stage"),
            (7, -12.5, ALERT),
            (6, -14.29, ALERT),
            (2, -66.67, ALERT),
        ]
        + [(0, None, "Source stage"), *[(0, None, "OK")] * 3] * 4,
    ),
    "delivery_scorecard": Example(
        {
            "files": [
                (*DEAL_FILE[:2], [], 0),
                DEAL_FILE,
                (DEAL_FILE[0], "2024-05-01", [], None),
            ]
        },
        "*",
        [("revenue_bookings", 2, 1, 50.0, 50.0, 8, 12.5, 12.5)],
    ),
    "validation_gate": Example(
        {
            "files": [
                DEAL_FILE,
                (DEAL_FILE[0], "2024-05-01", ["x"] * 4),
                (DEAL_FILE[0], "2024-06-01", ["x"]),
                (DEAL_FILE[0], "2024-07-01", ["x"] * 2, 1),
                (layouts.SPONSORSHIP_EXPORT, "2024-01-01", ["A,,,,205,,,,,"] * 3),
            ]
        },
        "data_lines out_of_range variances verdict",
        [(8, 1, 0, "flag"), (4, 0, 0, "pass"), (1, 0, 0, "hold"), (2, 0, 0, "hold")]
        + [(3, 0, 1, "flag")],
    ),
    "resent_file_changes": Example(
        {
            "files": [
                (*DEAL_FILE[:2], ["a", "b", "c", "c"]),
                (*DEAL_FILE[:2], ["c", "", "B", "a"]),
            ]
        },
        "line_text times_before times_after change",
        [("b", 1, 0, "removed"), ("B", 0, 1, "added"), ("c", 2, 1, "recounted")],
    ),
    "check_delivered_ranges": Example(
        {
            "files": [
                DEAL_FILE,
                (
                    layouts.REP_ACTIVITY,
                    "2024-01-01",
                    [
                        ",,,,500,0,, 501 ,1000000.01,",
                        ",,,,-1,,,,1000000,",
                        ",,,,999,,,,,Test",
                    ],
                ),
            ]
        },
        "field value side",
        [("Opp_Amt", -5, "low"), ("calls_made", -1, "low")]
        + [("deals_closed", 501, "high"), ("revenue", 1_000_000.01, "high")],
    ),
    # Files arrive 31 days after their period starts, so the first two arrive exactly at the
    # start of the previous week's run.
    "current_exception_report": Example(
        {
            "files": [
                (
                    DEAL_FILE[0],
                    "2024-10-25",
                    [make_deal_line(account, "", "", 1000) for account in "ABC"],
                ),
                (
                    layouts.SPONSORSHIP_EXPORT,
                    "2024-10-25",
                    ["A,,,,1501,,,,,", "B,,,,1000,,,,,"],
                ),
                (
                    layouts.SPONSORSHIP_EXPORT,
                    "2024-10-25",
                    ["A,,,,1500,,,,,", "B,,,,,,,,,"],
                    1,
                ),
            ]
        },
        "account_id discrepancy flag prev_discrepancy prev_flag state",
        [
            ("A", 500, "ok", 501, "variance", "cleared"),
            ("B", 1000, "variance", 0, "ok", "new"),
        ]
        + [("C", None, "unmatched", None, "unmatched", "standing")],
    ),
}


def plain(value):
    """Normalize dates to ISO strings and numbers to floats so expected rows can use simple literals."""
    if isinstance(value, date):
        return value.isoformat()
    return float(value) if isinstance(value, int | Decimal) else value


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    root_dir = tmp_path_factory.mktemp("examples")

    def run_example(job: str) -> list:
        data_folder = DataFolder(root_dir / job)
        example = EXAMPLES[job]
        for table_name, rows in example.tables.items():
            if table_name != "files":
                data_folder.add(table_name, rows)
        for delivery_args in example.tables.get("files", []):
            data_folder.deliver(*delivery_args)
        return (
            JOBS[job](spark, data_folder.path).select(example.columns.split()).collect()
        )

    yield from submit_test_cases(request, run_example)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(request, started, job):
    actual = started.pop(request.node.nodeid).result()
    expected = EXAMPLES[job].rows

    assert_same_rows(
        *([map(plain, row) for row in rows] for rows in (actual, expected))
    )
