"""Compare each job with its reference SQL on sample, edge-case and empty datasets."""

from itertools import pairwise

import pytest

from revtally.plans.catalog import JOBS, get_reference_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.side_by_side import submit_test_cases
from tests.support.tables import DataFolder

# Output sort columns per job. A "-" prefix means descending; nulls compare lowest.
EXPECTED_SORT_ORDERS = {
    "kpi_weekly_rollup": ["-week_start_date", "-total_closed"],
    "kpi_weekly_short": ["-week_start_date", "-total_closed"],
    "kpi_team_rank": ["manager_name", "team_rank"],
    "kpi_wow_trend": ["rep_id", "-week_start_date"],
    "declining_activity": ["rep_id"],
    "bookings_monthly": ["yr", "mn", "-monthly_value"],
    "bookings_team_share": ["manager_name", "team_rank"],
    "bookings_cohort": ["cohort_yr", "cohort_mn"],
    "quiet_reps": ["manager_name"],
    "commission_tiered_register": ["yr", "mn", "-commission_earned"],
    "consistent_performers": ["-avg_attainment_pct"],
    "reconcile_sources": ["-discrepancy_amount"],
    "reconcile_matched": ["-discrepancy"],
    "stage_row_counts": ["stage_order"],
    "report_stage_counts": ["report", "stage_order"],
    "stale_open_deals": ["-days_since_activity"],
    "forecast_variance": ["-forecast_month"],
    "forecast_variance_short": ["-forecast_month", "rep_name"],
}
TABLE_JOBS = [name for name in JOBS if name != "land_csv_files"]
CASES = [
    (tables, job) for tables in ("sample", "awkward", "empty") for job in TABLE_JOBS
]


@pytest.fixture(scope="module")
def started(request, spark, cramped, sample_root, awkward, tmp_path_factory):
    dataset_configs = {
        "sample": (spark, str(sample_root / "sf0.01")),
        "awkward": (cramped, awkward.path),
        "empty": (spark, DataFolder(tmp_path_factory.mktemp("empty")).path),
    }

    def run_case(tables: str, job: str):
        session, data_dir = dataset_configs[tables]
        result_df = JOBS[job](session, data_dir)
        reference_sql = get_reference_sql(job)
        return (
            result_df.columns,
            result_df.collect(),
            reference_sql and run_sql(data_dir, reference_sql),
        )

    yield from submit_test_cases(request, run_case)


def is_in_order(row, next_row, sort_keys: list[str]) -> bool:
    for sort_key in sort_keys:
        first = row[sort_key.lstrip("-")]
        second = next_row[sort_key.lstrip("-")]
        if first != second:
            ascending = first is None or (second is not None and first < second)
            return ascending != sort_key.startswith("-")
    return True


@pytest.mark.parametrize(("tables", "job"), CASES)
def test_job_matches_reference_sql(request, started, tables, job):
    columns, rows, expected = started.pop(request.node.nodeid).result()

    assert rows or tables != "sample"
    assert all(
        is_in_order(*pair, EXPECTED_SORT_ORDERS.get(job, [])) for pair in pairwise(rows)
    )
    if expected:
        assert columns == expected[0]
        assert_same_rows(rows, expected[1])
