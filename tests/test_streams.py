"""Tests that streaming jobs match their batch results regardless of arrival order or restarts."""

from contextlib import suppress
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from revtally.plans import streams
from revtally.plans.catalog import JOBS
from revtally.sources import layouts
from revtally.sources.tables import read_table
from revtally.storage import tables
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql

# Job name -> (streaming input tables, static input tables).
STREAM_INPUTS = {
    "stream_ingest_drops": (["export_lines"], ["export_files"]),
    "stream_weekly_activity": (["activity_log"], []),
    "stream_account_staleness": (["activity_log"], []),
    "stream_quota_attainment": (["deal_updates"], ["commission_quota"]),
    "stream_reconciliation": (["sponsorship_export", "booked_accounts"], []),
    "stream_activity_drop_alerts": (["rep_activity"], []),
}
# Job name -> (quarantine log name, query for the rows expected in it).
EXPECTED_QUARANTINES = {
    "stream_weekly_activity": (
        "contacts_without_rep_or_date",
        "from activity_log where rep_id is null or activity_date is null",
    ),
    "stream_reconciliation": (
        "revenue_without_account",
        "from (from sponsorship_export union all by name from booked_accounts)"
        " where account_id is null",
    ),
}


def inject_failure_after_commit(monkeypatch) -> set[str]:
    """Patch each table to raise once, right after its next successful commit.

    Return a set that collects the paths of the tables as they fail.
    """
    original_commit = tables._StoredTable._commit
    failed_paths = set()

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        if table.folder.path not in failed_paths:
            failed_paths.add(table.folder.path)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(tables._StoredTable, "_commit", commit_then_fail)
    return failed_paths


@pytest.mark.parametrize("job", STREAM_INPUTS)
def test_stream_recovers_from_failure_without_double_counting(
    cramped, awkward, data, out_dir, monkeypatch, job
):
    streaming_tables, static_tables = STREAM_INPUTS[job]
    rows = {
        name: run_sql(awkward.path, f"from {name}")[1]
        for name in streaming_tables + static_tables
    }
    for name in static_tables:
        data.add(name, rows[name])
    for name in streaming_tables:
        Random(6).shuffle(rows[name])

    def add_batch(batch_index: int) -> None:
        for name in streaming_tables:
            data.add(name, rows[name][batch_index::3])

    def run_stream():
        return JOBS[job](cramped, data.path, out_dir=out_dir, files_per_batch=2)

    add_batch(0)
    add_batch(1)
    assert_matches_sql(run_stream(), job, data.path)

    add_batch(2)
    failed_paths = inject_failure_after_commit(monkeypatch)
    for _ in range(2):
        with suppress(StreamingQueryException):
            run_stream()
    assert failed_paths
    assert_matches_sql(run_stream(), job, awkward.path)

    if job in EXPECTED_QUARANTINES:
        log_name, invalid_rows_sql = EXPECTED_QUARANTINES[job]
        quarantined_df = cramped.read.parquet(f"{out_dir}/exceptions/{log_name}")
        assert (
            quarantined_df.count()
            == len(run_sql(awkward.path, invalid_rows_sql)[1])
            > 0
        )


def test_late_row_retracts_alert_and_triggers_next_one(cramped, data, out_dir):
    def add_activity(*weekly_calls: tuple[int, int]) -> Path:
        rows = [
            ("R1", "", "", f"2024-01-{day:02d}", calls) for day, calls in weekly_calls
        ]
        return data.add("rep_activity", rows)

    def run_stream():
        alerts_df = streams.stream_activity_drop_alerts(
            cramped, data.path, out_dir=out_dir
        )
        return alerts_df.selectExpr("day(week_start_date)", "calls", "prev_calls")

    first_file = add_activity((1, 100), (8, 60), (22, 60))
    assert_same_rows(run_stream(), [(8, 60, 100)])

    first_file.write_text(
        "made unreadable for the test: a resumed stream must not open it again"
    )
    add_activity((8, 40))
    assert_same_rows(run_stream(), [(22, 60, 100)])


def test_stream_reads_date_partitioned_table(cramped, awkward, tmp_path):
    activity_df = read_table(cramped, awkward.path, "activity_log")
    activity_df.write.partitionBy("activity_date").parquet(
        str(tmp_path / "activity_log.parquet")
    )

    staleness_df = streams.stream_account_staleness(cramped, str(tmp_path))

    assert_matches_sql(staleness_df, "stream_account_staleness", awkward.path)


def test_attainment_reflects_reopened_deals_and_revised_quotas(spark, data, out_dir):
    def make_update(update_id: int, deal_id: int, rep_id: str, status: str) -> tuple:
        return (
            update_id,
            deal_id,
            False,
            "A1",
            rep_id,
            "2024-01-09",
            90,
            status,
            "",
            "2024-02-01",
        )

    def run_stream():
        attainment_df = streams.stream_quota_attainment(
            spark, data.path, out_dir=out_dir
        )
        return attainment_df.select("rep_id", "attainment_pct", "attainment_band")

    data.add(
        "deal_updates",
        [make_update(1, 1, "R1", "Closed Won"), make_update(2, 2, "R2", "Closed Won")],
    )
    assert_same_rows(
        run_stream(), [("R1", None, "Below Target"), ("R2", None, "Below Target")]
    )

    data.add("deal_updates", [make_update(3, 2, "R2", "Open")])
    data.add("commission_quota", [("R1", "", "", "2024-01-31", 100)])
    assert_same_rows(run_stream(), [("R1", 90.0, "At Risk")])


def test_redelivered_file_replaces_previously_loaded_rows(spark, data, out_dir):
    def run_stream():
        periods_df = streams.stream_ingest_drops(spark, data.path, out_dir=out_dir)
        return periods_df.select(
            "file_id", "valid_records", "malformed_lines", "amount_total"
        )

    # The input lines are synthetic.
    first_file_id = data.deliver(
        layouts.REP_ACTIVITY, "2024-01-01", ["R1,,,,1,1,1,1,10,", "broken"]
    )
    assert_same_rows(run_stream(), [(first_file_id, 1, 1, 10)])

    second_file_id = data.deliver(
        layouts.REP_ACTIVITY, "2024-01-01", ["R1,,,,1,1,1,1,25,"]
    )
    data.add_lines(first_file_id, ["R2,,,,1,1,1,1,99,"])
    assert_same_rows(run_stream(), [(second_file_id, 1, 0, 25)])


def test_lines_arriving_before_file_registration_are_not_lost(
    spark, data, out_dir, monkeypatch
):
    def run_stream():
        periods_df = streams.stream_ingest_drops(spark, data.path, out_dir=out_dir)
        return periods_df.select("valid_records", "amount_total")

    # The input lines are synthetic.
    data.add_lines(1, ["R1,,,,1,1,1,1,10,"])
    assert run_stream().isEmpty()
    data.add_lines(1, ["R2,,,,1,1,1,1,200,"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_failure_after_commit(patch)
        run_stream()

    assert (
        data.deliver(layouts.REP_ACTIVITY, "2024-01-01", ["R3,,,,1,1,1,1,3000,"]) == 1
    )
    assert_same_rows(run_stream(), [(3, 3210)])
    data.add_lines(1, ["R4,,,,1,1,1,1,40000,"])
    assert_same_rows(run_stream(), [(4, 43_210)])
