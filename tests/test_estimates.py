"""Check that approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from revtally.functions.periods import first_of_month, first_of_quarter
from revtally.plans import activity, bookings
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import DataFolder


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> DataFolder:
    """Build a dataset whose account and value cardinality exceeds every sketch's capacity."""
    folder = DataFolder(tmp_path_factory.mktemp("crowded"))
    rng = Random(7)
    heavy_hitters = ["five"] * 3000 + ["almost_four"] * 2390 + ["ten"] * 6000
    accounts = heavy_hitters + [
        f"A{number}" for number in range(60_000 - len(heavy_hitters))
    ]
    days = [date(2024, month, 5) for month in (1, 2, 4)]
    log_rows = [
        (n, account, f"R{n % 3}", days[n % 3]) for n, account in enumerate(accounts)
    ]
    folder.add("activity_log", log_rows)
    folder.add("reps", [(f"R{n}", "", "M1") for n in range(3)])
    won_deal = {
        "booking_status": "Closed Won",
        "created_date": days[0],
        "booking_date": days[1],
    }
    amounts = [round(rng.lognormvariate(9, 1), 2) for _ in range(60_000)]
    folder.add(
        "revenue_bookings", [won_deal | {"booking_value": amount} for amount in amounts]
    )
    return folder


@pytest.fixture(params=["sample", "awkward", "crowded"])
def data_dir(request, sample_root) -> str:
    if request.param == "sample":
        return str(sample_root / "sf0.01")
    return request.getfixturevalue(request.param).path


def test_account_coverage(spark, data_dir):
    account_ids = defaultdict(list)
    _, log_rows = run_sql(
        data_dir, "select activity_type, activity_date, account_id from activity_log"
    )
    for activity_type, day, account in log_rows:
        if day and account is not None:
            period_starts = {
                "month": first_of_month(day),
                "quarter": first_of_quarter(day),
                "all": None,
            }
            for period in period_starts.items():
                account_ids[(activity_type, *period)].append(account)

    rows = activity.approx_account_coverage(spark, data_dir).collect()

    assert_same_rows(
        [row[:4] for row in rows],
        [(*key, len(ids)) for key, ids in account_ids.items()],
    )
    for row in rows:
        assert row.approx_accounts == pytest.approx(
            len(set(account_ids[row[:3]])), rel=0.03
        )


def test_stored_monthly_sketches_are_merged_without_recomputation(spark, data, out_dir):
    data.add("activity_log", [(1, "A1", "R1", "2024-01-05")])
    activity.approx_account_coverage(spark, data.path, out_dir=out_dir)
    data.add(
        "activity_log", [(2, "A1", "R1", "2024-02-29"), (3, "A2", "R1", "2024-01-06")]
    )

    february = [date(2024, 2, 1)]
    coverage_df = activity.approx_account_coverage(
        spark, data.path, periods=february, out_dir=out_dir
    )

    assert_same_rows(
        coverage_df.filter("grain = 'all'").select("log_rows", "approx_accounts"),
        [(2, 1)],
    )


def test_busiest_accounts(spark, data_dir):
    _, log_rows = run_sql(
        data_dir,
        "select manager_id, account_id from activity_log join reps using (rep_id)"
        " where manager_id is not null and account_id is not null",
    )
    pair_counts = Counter(log_rows)
    team_counts = Counter(team for team, _ in log_rows)

    actual = {
        row[:2]: row
        for row in activity.approx_busiest_accounts(spark, data_dir).collect()
    }

    assert {
        pair for pair, n in pair_counts.items() if 20 * n >= team_counts[pair[0]]
    } <= actual.keys()
    for pair, row in actual.items():
        assert row.team_rows == team_counts[row.manager_id] <= 25 * pair_counts[pair]
        assert abs(row.approx_rows - pair_counts[pair]) <= row.team_rows / 100


def test_deal_size_quantiles(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        "select region, product_type, list(booking_value), list(booking_date - created_date)"
        " from revenue_bookings where booking_status = 'Closed Won'"
        " and booking_value + (booking_date - created_date) is not null group by all",
    )

    rows = {
        row[:2]: row
        for row in bookings.approx_deal_size_quantiles(spark, data_dir).collect()
    }

    assert len(rows) == len(groups)
    for region, product, amounts, days in groups:
        row = rows[region, product]
        assert row.deals == len(amounts)
        for column in ("value_p50", "value_p90", "value_p99", "days_p50", "days_p90"):
            sorted_values = sorted(days if "days" in column else amounts)
            quantile = int(column[-2:]) / 100
            assert row[column] in sorted_values
            assert bisect_left(sorted_values, row[column]) <= (quantile + 0.005) * len(
                sorted_values
            )
            assert bisect_right(sorted_values, row[column]) >= (quantile - 0.005) * len(
                sorted_values
            )
