"""Tests that rerunning a job on its existing output matches a fresh run on the same data."""

from collections import Counter
from pathlib import Path
from shutil import copytree

import duckdb
import pytest

from revtally.plans.catalog import JOBS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.side_by_side import submit_test_cases
from tests.support.tables import DataFolder

STATEFUL_JOBS = """
    weekly_report_run monthly_report_run weekly_rep_activity_dashboard
    weekly_sales_progression_tracker monthly_bookings_file monthly_forecasting_file
    monthly_commission_register sponsorship_reconciliation_report quarterly_region_file
    current_exception_report report_stage_counts ingest_rep_activity ingest_sponsorship_export
    ingest_revenue_bookings ingest_forecasting_data ingest_by_header check_delivered_ranges
    upsert_commission_quota exception_log validation_gate delivery_scorecard check_ranges
    inner_join_loss_audit reconcile_resolved_accounts activity_quota_join route_unmatched_deals
    actuals_month_over_month merge_deal_updates restate_changed_months stream_ingest_drops
""".split()
TABLES_TO_DUPLICATE = """
    rep_activity activity_log revenue_bookings deal_updates sponsorship_export booked_accounts
    forecasting_data
""".split()


def simulate_new_data(data: DataFolder) -> None:
    """Append duplicate rows, late-arriving lines and redelivered files.

    Each row in ``TABLES_TO_DUPLICATE`` gets two more copies. A third of the files get late
    lines, and another third are redelivered.
    """
    queries = {
        name: f"from {name} union all from {name}" for name in TABLES_TO_DUPLICATE
    }
    redelivery_filter = """file_id % 3 = 1
        and file_id in (select max(file_id) from export_files group by source_name, period_start)"""
    queries[
        "export_lines"
    ] = f"""
        select line_id + 1000000, file_id, line_text from export_lines where file_id % 3 = 0
        union all
        select line_id + 2000000, file_id + 2000, line_text from export_lines where {redelivery_filter}"""
    queries[
        "export_files"
    ] = f"""
        select * replace (file_id + 2000 as file_id) from export_files where {redelivery_filter}"""
    for name, query in queries.items():
        data.add(name, run_sql(data.path, query)[1])


def read_exception_logs(out_dir: Path) -> Counter:
    """Return counts of all exception log entries, keyed by log name and row."""
    entries = Counter()
    with duckdb.connect() as connection:
        for file in out_dir.glob("exceptions/**/*.parquet"):
            log_name = tuple(
                part
                for part in file.parent.relative_to(out_dir).parts
                if "=" not in part
            )
            scan = f"read_parquet('{file}', hive_partitioning = false)"
            rows = connection.sql(
                f"select * exclude (first_seen_at) from {scan}"
            ).fetchall()
            entries.update((log_name, repr(row)) for row in rows)
    return entries


def count_report_rows(out_dir: Path) -> Counter:
    """Return the row count of each non-empty report and published period."""
    row_counts = Counter()
    for file in [
        *out_dir.glob("published/**/*.csv"),
        *out_dir.glob("reports/**/*.csv"),
    ]:
        row_counts[file.parent.relative_to(out_dir)] += len(
            file.read_bytes().splitlines()[1:]
        )
    return +row_counts


@pytest.fixture(scope="module")
def started(request, spark, awkward, tmp_path_factory):
    root = tmp_path_factory.mktemp("second_runs")

    def run_job(job: str) -> list[tuple[list, Path]]:
        data = DataFolder(copytree(awkward.path, root / job / "data"))
        rerun_dir = root / job / "continued"
        fresh_dir = root / job / "fresh"
        JOBS[job](spark, data.path, out_dir=str(rerun_dir))
        simulate_new_data(data)
        return [
            (JOBS[job](spark, data.path, out_dir=str(out_dir)).collect(), out_dir)
            for out_dir in (rerun_dir, fresh_dir)
        ]

    yield from submit_test_cases(request, run_job)


@pytest.mark.parametrize("job", STATEFUL_JOBS)
def test_rerun_matches_fresh_run(request, started, job):
    (rerun_rows, rerun_dir), (fresh_rows, fresh_dir) = started.pop(
        request.node.nodeid
    ).result()

    assert_same_rows(rerun_rows, fresh_rows)
    assert count_report_rows(rerun_dir) == count_report_rows(fresh_dir)
    assert not read_exception_logs(fresh_dir) - read_exception_logs(rerun_dir)
