"""Test ingestion and the publishing, holding and resuming of reports, using synthetic CSV data."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest

from revtally.plans import ingest, recurring, runs
from revtally.reports import recurring as recurring_reports
from revtally.sources import layouts
from revtally.storage.audit import RowCountError
from revtally.storage.outputs import JobOutputs
from revtally.storage.tables import read_stored_table
from tests.support.compare import assert_matches_sql, assert_same_rows, values

WEEKS = [date(2024, 1, day) for day in (1, 8, 15, 22)]
JANUARY = date(2024, 1, 1)
DASHBOARD, TRACKER = (report.name for report in runs.WEEKLY_REPORTS)
SPONSOR_LINE = "A1,Acme,Gold,Expo 2024,1000,10,Yes,NA,1,"


def make_activity_lines(week: date, calls: int = 10) -> list[str]:
    return [f'R{rep},"Doe, ""J""",Mo,{week},{calls},2,1,1,250,' for rep in range(1, 5)]


def read_csv_rows(folder: Path) -> list[dict]:
    files = sorted(folder.glob("*.csv"))
    return [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]


def published(out_dir: str, report: str) -> dict[date, list[dict]]:
    """Return a report's published rows by period, omitting empty partitions."""
    folders = Path(out_dir, "published", report).glob("period_start=*")
    rows_by_period = {
        date.fromisoformat(folder.name[-10:]): read_csv_rows(folder)
        for folder in folders
    }
    return {period: rows for period, rows in rows_by_period.items() if rows}


def list_data_files(folder: str | Path) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


@pytest.fixture
def weekly(data):
    """Set up two valid weeks (one with a malformed line), a late week and a truncated week."""
    data.deliver(
        layouts.REP_ACTIVITY, WEEKS[0], [*make_activity_lines(WEEKS[0]), "R9,broken"]
    )
    data.deliver(layouts.REP_ACTIVITY, WEEKS[1], make_activity_lines(WEEKS[1], calls=6))
    data.deliver(
        layouts.REP_ACTIVITY, WEEKS[2], make_activity_lines(WEEKS[2]), hours_late=1
    )
    data.deliver(layouts.REP_ACTIVITY, WEEKS[3], make_activity_lines(WEEKS[3])[:1])
    for week in WEEKS:
        data.deliver(layouts.SPONSORSHIP_EXPORT, week, [SPONSOR_LINE])
    data.deliver(
        layouts.COMMISSION_QUOTA, JANUARY, ["R1,Ada,Mo,2024-01-31,1000,0,0.1,"]
    )
    data.deliver(
        layouts.REVENUE_BOOKINGS, JANUARY, ["1,A1,R1,,,,,2024-01-05,900,Closed Won,,"]
    )
    return data


def test_weekly_run_publishes_valid_weeks_and_holds_the_rest(spark, weekly, out_dir):
    outcomes = runs.weekly_report_run(spark, weekly.path, out_dir=out_dir).collect()

    dashboard = published(out_dir, DASHBOARD)
    tracker = published(out_dir, TRACKER)
    assert set(dashboard) == set(tracker) == set(WEEKS[:2])
    rep_row = next(row for row in dashboard[WEEKS[0]] if row["rep_id"] == "R1")
    assert (rep_row["rep_name"], rep_row["attainment_pct"]) == ('Doe, "J"', "25.0")
    assert {row["calls_wow_delta"] for row in tracker[WEEKS[1]]} == {"-4"}

    files_before = list_data_files(f"{out_dir}/published") | list_data_files(
        f"{out_dir}/tables"
    )
    assert_same_rows(
        runs.weekly_report_run(spark, weekly.path, out_dir=out_dir), outcomes
    )
    assert (
        list_data_files(f"{out_dir}/published") | list_data_files(f"{out_dir}/tables")
        == files_before
    )

    alerts_df = spark.read.parquet(f"{out_dir}/alerts/held_periods/weekly_reports")
    assert_same_rows(
        alerts_df.select("period_start", "late_sources", "short_sources"),
        [(WEEKS[2], 1, 0), (WEEKS[3], 0, 1)],
    )
    exceptions_df = spark.read.parquet(f"{out_dir}/exceptions/files/rep_activity")
    assert_same_rows(
        exceptions_df.select("reason", "line_text"), [("malformed", "R9,broken")]
    )
    variances_df = spark.read.parquet(f"{out_dir}/exceptions/revenue_flags")
    assert_same_rows(variances_df.select("account_id", "discrepancy"), [("A1", 3100)])


def test_failed_run_resumes_and_reprocesses_redelivered_files(
    spark, weekly, out_dir, monkeypatch
):
    original_publish = JobOutputs.publish_periods

    def publish_with_tracker_failure(outputs, name, df, *periods):
        if name == TRACKER:
            df = df.filter("assert_true(day(week_start_date) = 1, 'stopped') is null")
        original_publish(outputs, name, df, *periods)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(JobOutputs, "publish_periods", publish_with_tracker_failure)
        runs.weekly_report_run(spark, weekly.path, out_dir=out_dir)
    assert not published(out_dir, TRACKER)
    dashboard_files = list_data_files(Path(out_dir, "published", DASHBOARD))

    runs.weekly_report_run(spark, weekly.path, out_dir=out_dir)
    assert set(published(out_dir, TRACKER)) == set(WEEKS[:2])
    assert list_data_files(Path(out_dir, "published", DASHBOARD)) == dashboard_files

    weekly.deliver(
        layouts.REP_ACTIVITY,
        WEEKS[3],
        make_activity_lines(WEEKS[3], calls=30),
        hours_late=9,
    )
    weekly.deliver(layouts.SPONSORSHIP_EXPORT, WEEKS[1], [], hours_late=9)
    rerun_df = runs.weekly_report_run(
        spark, weekly.path, periods=WEEKS[1::2], out_dir=out_dir
    )
    assert values(rerun_df, "period_start", "outcome") == {
        WEEKS[1]: "held",
        WEEKS[3]: "published",
    }
    for report in (DASHBOARD, TRACKER):
        assert set(published(out_dir, report)) == {WEEKS[0], WEEKS[3]}
    assert (
        list_data_files(
            Path(out_dir, "published", DASHBOARD, f"period_start={WEEKS[0]}")
        )
        < dashboard_files
    )
    assert [
        row["calls_wow_delta"] for row in published(out_dir, TRACKER)[WEEKS[3]]
    ] == ["20"] * 4

    weekly.deliver(layouts.SPONSORSHIP_EXPORT, WEEKS[1], [SPONSOR_LINE], hours_late=10)
    runs.weekly_report_run(spark, weekly.path, periods=[WEEKS[1]], out_dir=out_dir)
    assert len(published(out_dir, DASHBOARD)[WEEKS[1]]) == 4


def test_monthly_run_rewrites_only_affected_partitions(spark, data, out_dir):
    def deliver_month(month: int, amount: int) -> None:
        period = date(2024, month, 1)
        day = date(2024, month, 5)
        data.deliver(
            layouts.REVENUE_BOOKINGS,
            period,
            [f"1,A1,R1,,,,,{day},{amount},Closed Won,,"],
        )
        data.deliver(layouts.FORECASTING_DATA, period, [f"R1,,,{day},1,1,{amount},,,"])

    def run_and_get_written_partitions() -> set[tuple[str, int]]:
        files_before = list_data_files(f"{out_dir}/published")
        runs.monthly_report_run(spark, data.path, out_dir=out_dir)
        new_files = list_data_files(f"{out_dir}/published") - files_before
        return {(file.parts[-3], int(file.parts[-2][-5:-3])) for file in new_files}

    bookings, forecasts, _ = (report.name for report in runs.MONTHLY_REPORTS)
    deliver_month(1, 100)
    deliver_month(2, 20)
    run_and_get_written_partitions()

    deliver_month(3, 3)
    assert run_and_get_written_partitions() == {(bookings, 3), (forecasts, 3)}

    deliver_month(2, 50)
    assert run_and_get_written_partitions() == {
        (bookings, 2),
        (bookings, 3),
        (forecasts, 2),
    }
    assert (
        published(out_dir, bookings)[date(2024, 3, 1)][0]["running_ytd_bookings"]
        == "153.00"
    )


def test_unregistered_period_raises_value_error(spark, data):
    with pytest.raises(ValueError, match="2024-01-02"):
        runs.monthly_report_run(spark, data.path, periods=[date(2024, 1, 2)])


def test_held_monthly_report_does_not_block_other_reports(spark, data, out_dir):
    deal_lines = [
        "1,A1,R1,,,,,2024-01-05,900,Closed Won,,",
        "2,A1,R1,,,,,,50,Closed Won,,",
    ]
    quota_lines = [
        "R1,,,2024-01-15,1,1,0.1,",
        "R1,,,2024-01-31,100,200,8,",
        ",,,2024-01-31,1,1,0.1,",
    ]
    data.deliver(layouts.REVENUE_BOOKINGS, JANUARY, deal_lines)
    data.deliver(layouts.COMMISSION_QUOTA, JANUARY, quota_lines)
    data.deliver(layouts.FORECASTING_DATA, JANUARY, [], hours_late=None)

    outcomes_df = runs.monthly_report_run(spark, data.path, out_dir=out_dir)

    bookings, forecasts, commissions = (report.name for report in runs.MONTHLY_REPORTS)
    expected = {bookings: "published", forecasts: "held", commissions: "published"}
    assert values(outcomes_df, "report", "outcome") == expected
    assert [row["amount"] for row in published(out_dir, bookings)[JANUARY]] == [
        "900.00"
    ]
    (commission_row,) = published(out_dir, commissions)[JANUARY]
    assert commission_row["commission_earned"] == "1600.00"
    assert not published(out_dir, forecasts)
    assert spark.read.parquet(f"{out_dir}/alerts/held_periods/{forecasts}").count() == 1
    assert (
        spark.read.parquet(f"{out_dir}/exceptions/wins_without_close_date").count() == 1
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/exceptions/commission_terms").select("reason"),
        [("replaced",), ("rate_out_of_range",), ("no_rep_or_month",)],
    )


def test_appending_to_source_file_republishes_report(spark, data, out_dir):
    won_line = "1,A1,R1,,,,,2024-01-05,900,Closed Won,,"
    file_id = data.deliver(layouts.REVENUE_BOOKINGS, JANUARY, [won_line])
    runs.monthly_report_run(spark, data.path, out_dir=out_dir)

    data.add_lines(file_id, [won_line])
    runs.monthly_report_run(spark, data.path, out_dir=out_dir)

    (month_row,) = published(out_dir, recurring.BOOKINGS_FILE.name)[JANUARY]
    assert month_row["amount"] == "1800.00"


def test_report_overwrites_previous_output_unless_row_count_check_fails(
    spark, data, out_dir, monkeypatch
):
    report_dir = Path(out_dir, "reports", DASHBOARD)
    for calls in (10, 20):
        data.deliver(
            layouts.REP_ACTIVITY, WEEKS[0], make_activity_lines(WEEKS[0], calls) * 2
        )
        recurring.weekly_rep_activity_dashboard(spark, data.path, out_dir=out_dir)

    assert [row["total_calls"] for row in read_csv_rows(report_dir)] == ["40"] * 4
    assert spark.read.parquet(f"{out_dir}/exceptions/weeks_without_quota").count() == 4
    metrics_file = max(Path(out_dir, "figures", "row_counts", DASHBOARD).glob("*.json"))
    assert [check["found"] for check in json.loads(metrics_file.read_text())] == [8, 4]

    build_dashboard = recurring_reports.activity_dashboard
    monkeypatch.setattr(
        recurring_reports,
        "activity_dashboard",
        lambda *dfs: build_dashboard(*dfs).dropna(),
    )
    with pytest.raises(RowCountError, match="quota join"):
        recurring.weekly_rep_activity_dashboard(spark, data.path, out_dir=out_dir)
    assert len(read_csv_rows(report_dir)) == 4


def test_reingesting_a_period_overwrites_it(spark, data, out_dir):
    def ingest_and_get_calls(**options) -> list[int]:
        records_df = ingest.ingest_rep_activity(
            spark, data.path, out_dir=out_dir, **options
        )
        return sorted(row.calls_made for row in records_df.collect())

    first_file_id = data.deliver(
        layouts.REP_ACTIVITY, WEEKS[0], [make_activity_lines(WEEKS[0], 1)[0], "bad"]
    )
    data.deliver(
        layouts.REP_ACTIVITY, WEEKS[1], [make_activity_lines(WEEKS[1], 2)[0], "worse"]
    )
    assert ingest_and_get_calls() == [1, 2]

    data.add_lines(first_file_id, make_activity_lines(WEEKS[0], 3)[:1])
    assert ingest_and_get_calls(periods=[WEEKS[0]]) == [1, 2, 3]

    data.deliver(layouts.REP_ACTIVITY, WEEKS[1], [])
    assert ingest_and_get_calls() == [1, 3]
    exceptions_df = ingest.exception_log(spark, data.path, out_dir=out_dir)
    assert_same_rows(exceptions_df.select("line_text", "action"), [("bad", "rejected")])


def test_each_file_is_parsed_using_its_own_header(spark, data, out_dir):
    reordered_lines = [
        "",
        '" Revenue",extra,REP_ID,rep_id',
        "12.5,?,R1,R9",
        ',"a,b", R2 ,',
    ]
    reordered_lines += ["x,,R3,", "1,,R4"]
    short_header = layouts.REP_ACTIVITY.header.removesuffix(",revenue,record_status")
    headerless_lines = ["rep_id,,,,,,,,7,", "R6,,,,,,,,1, Test"]
    data.deliver(layouts.REP_ACTIVITY, WEEKS[0], [*reordered_lines, reordered_lines[1]])
    data.deliver(
        layouts.REP_ACTIVITY, WEEKS[1], [short_header, f"R5,Ada,Mo,{WEEKS[1]},9,,1,1"]
    )
    data.deliver(
        layouts.REP_ACTIVITY, WEEKS[2], [*headerless_lines, layouts.REP_ACTIVITY.header]
    )

    lines_df = ingest.ingest_by_header(spark, data.path, out_dir=out_dir)

    assert_same_rows(
        lines_df.selectExpr(
            "outcome", "size(absent_columns)", "rep_id", "record_date", "amount"
        ),
        [("loaded", 8, "R1", None, 12.5), ("loaded", 8, "R2", None, 0)]
        + [("malformed", 8, None, None, None)] * 2
        + [("loaded", 2, "R5", WEEKS[1], None), ("loaded", 0, "rep_id", None, 7)]
        + [("test_or_deleted", 0, None, None, None)],
    )
    assert_matches_sql(lines_df, "ingest_by_header", data.path)
    stored_df = read_stored_table(
        spark, f"{out_dir}/tables/by_header/rep_activity"
    ).filter("rep_id = 'R5'")
    assert_same_rows(
        stored_df.select("calls_made", "meetings_booked", "revenue", "absent_columns"),
        [(9, 0, None, ["revenue", "record_status"])],
    )
    assert (
        spark.read.parquet(f"{out_dir}/exceptions/by_header/rep_activity").count() == 3
    )


def test_exception_report_lists_lines_excluded_from_account_totals(
    spark, data, out_dir
):
    lines = [
        SPONSOR_LINE,
        *[SPONSOR_LINE.removeprefix("A1")] * 2,
        f"{SPONSOR_LINE}Deleted",
        "broken",
    ]
    data.deliver(layouts.SPONSORSHIP_EXPORT, WEEKS[0], lines)

    recurring.current_exception_report(spark, data.path, out_dir=out_dir)

    report_rows = read_csv_rows(Path(out_dir, "reports", "current_exception_lines"))
    expected_reasons = ["malformed", "no_account", "no_account", "test_or_deleted"]
    assert sorted(row["reason"] for row in report_rows) == expected_reasons


def test_range_check_ignores_blank_values(spark, data):
    data.deliver(layouts.REP_ACTIVITY, WEEKS[0], ["R1,,,,0,,,,,", "R1,,,, ,,,,,"])

    violations_df = ingest.check_delivered_ranges(
        spark, data.path, ranges={"calls_made": (1, 9)}
    )

    assert_same_rows(violations_df.select("value", "side"), [(0, "low")])
