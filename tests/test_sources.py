"""Tests for parsing raw lines, reading CSV tables and ingesting files from the landing zone.

All input lines, including the deliberately malformed ones, are synthetic.
"""

import csv
import io
import os
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest

from revtally.plans import activity, ingest
from revtally.sources import landing, layouts
from revtally.sources.csv_files import read_csv
from revtally.sources.parsing import parse_lines
from revtally.sources.tables import read_table
from tests.support.compare import assert_same_rows, values
from tests.support.tables import make_df


def parse_test_lines(spark, layout, lines):
    return parse_lines(
        make_df(spark, "line_id int, line_text string", enumerate(lines)), layout
    )


def test_parser_assigns_first_matching_rejection_reason(spark):
    expected_reasons = {
        "R1,Ada,Mo,2024-02-29,100,90.5,0.08,Active": None,
        ' R1 ,"Ada, B.",, 2024-02-29 ," 100 ",,1,test': None,
        "R1,Ada,Mo,2023-02-29,100,90,0.08,Test": "malformed",
        'R1,Ada,Mo,2024-02-29,"1,250",90,0.08,': "malformed",
        "R1,Ada,Mo,2024-02-29,100,90.125,0.08,": "malformed",
        "R1,Ada,Mo,2024-02-29,100,90,0.08": "malformed",
        'R1,A"da,Mo,2024-02-29,100,90,0.08,': "malformed",
        ",Ada,Mo,2024-02-29,-100,90,0.08, Deleted ": "test_or_deleted",
        " ,Ada,Mo,2024-02-29,-100,90,0.08,": "missing_key",
        "R1,Ada,Mo,,100,90,1.0001,": "out_of_range",
    }

    actual = values(
        parse_test_lines(spark, layouts.COMMISSION_QUOTA, expected_reasons),
        "line_id",
        "reason",
    )
    assert actual == dict(enumerate(expected_reasons.values()))


@pytest.mark.parametrize("delimiter", [",", "|", "\t"])
def test_arbitrary_text_round_trips_through_csv(spark, delimiter):
    rng = Random(5)
    texts = [
        "".join(rng.choices('a"",|\t\\é𝒵 ', k=rng.randrange(6))) for _ in range(300)
    ]
    records = [
        *zip(texts[::3], texts[1::3], texts[2::3]),
        ("NA", '",' * 200_000, "null"),
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter).writerows(records)
    layout = layouts.Layout(
        "notes", "week", delimiter.join("abc"), {}, "a", delimiter=delimiter
    )

    assert_same_rows(
        parse_test_lines(spark, layout, buffer.getvalue().splitlines()).select(
            "a", "b", "c"
        ),
        [[text.strip(" ") or None for text in record] for record in records],
    )


def test_csv_columns_are_mapped_to_schema_by_header(spark, tmp_path):
    Path(tmp_path, "commission_quota.csv").write_text(
        '\ufeffquota;rep_id;status;month;rep_name\r\n1000;NA;x;2024-01-31;"A; ""B"""\r\n',
        "utf-8",
    )

    assert_same_rows(
        read_table(spark, str(tmp_path), "commission_quota"),
        [("NA", 'A; "B"', None, date(2024, 1, 31), Decimal(1000), None, None)],
    )


def test_reports_run_on_csv_tables(spark, tmp_path):
    Path(tmp_path, "rep_activity.csv").write_text(
        "rep_id,week_start_date,calls_made,deals_closed\nR1,2024-01-08,48,4\nR1,2024-01-01,9,9\n"
    )

    (row,) = activity.kpi_weekly_rollup(
        spark, str(tmp_path), as_of=date(2024, 1, 31)
    ).collect()
    assert (row.call_to_close_pct, row.performance_band) == (8.33, "On Track")
    assert row.total_booking_value is None


def test_read_csv_detects_header_and_infers_schema(spark, tmp_path):
    no_header_csv = tmp_path / "bare.csv"
    header_csv = tmp_path / "headed.csv"
    no_header_csv.write_text("R1|7|2024-01-01\n")
    header_csv.write_text("rep|calls|day\nR1|7|2024-01-01\n")
    expected = [("R1", 7, date(2024, 1, 1))]

    assert_same_rows(
        read_csv(spark, str(no_header_csv), "rep string, calls int, day date"), expected
    )
    assert_same_rows(read_csv(spark, str(no_header_csv)), expected)
    assert_same_rows(
        read_csv(spark, str(header_csv)).select("rep", "calls", "day"), expected
    )


def test_malformed_csv_record_fails_job(spark, tmp_path):
    Path(tmp_path, "booked_accounts.csv").write_text(
        "account_id,booked_revenue\nA1,n/a\n"
    )

    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        read_table(spark, str(tmp_path), "booked_accounts").collect()


def test_files_are_due_on_first_business_day_after_period_end():
    assert landing.due_at("rep_activity", date(2024, 11, 25)) == datetime(
        2024, 12, 2, 6
    )
    assert landing.due_at("commission_quota", date(2024, 10, 1)) == datetime(
        2024, 11, 1, 6
    )
    assert landing.due_at("commission_quota", date(2024, 5, 1)) == datetime(
        2024, 6, 3, 6
    )


class LandingZone:
    """A test landing directory and the data directory its files are ingested into."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.folder = root / "landing"
        self.data_dir = str(root / "data")
        self.folder.mkdir()

    def drop(self, name: str, lines: list[str], arrived_at: str) -> None:
        file = self.folder / name
        file.write_text("".join(f"{line}\r\n" for line in lines), newline="")
        mtime = (
            datetime.fromisoformat(arrived_at).replace(tzinfo=timezone.utc).timestamp()
        )
        os.utime(file, (mtime, mtime))

    def land(self, as_of: date):
        landing_dir = str(self.folder)
        return ingest.land_csv_files(
            self.spark, self.data_dir, landing_dir=landing_dir, as_of=as_of
        )


def test_landed_files_are_checked_by_validation_gate(spark, tmp_path):
    zone = LandingZone(spark, tmp_path)
    line = "R1,Ada,Mo,2024-01-01,5,1,1,1,100,"
    zone.drop(
        "rep_activity_2024-01-01.csv", [layouts.REP_ACTIVITY.header, line], "2024-01-08"
    )
    zone.drop("rep_activity_2024-01-08.csv", [line], "2024-01-15 06:00:01")
    zone.drop("rep_activity_2024-13-45.csv", [line], "2024-01-15")
    zone.land(date(2024, 1, 22))
    zone.drop("rep_activity_2024-01-01_v2.csv", [line, line], "2024-01-23")

    assert zone.land(date(2024, 1, 23)).count() == 1
    assert zone.land(date(2024, 1, 23)).count() == 0
    validation_df = ingest.validation_gate(spark, zone.data_dir)
    assert_same_rows(
        validation_df.selectExpr(
            "day(period_start)", "data_lines", "on_time", "verdict"
        ),
        [(1, 2, True, "pass"), (8, 1, False, "hold"), (15, 0, False, "hold")],
    )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    zone = LandingZone(session, tmp_path)
    lines = [str(i) for i in range(2000)]
    zone.drop("commission_quota_2024-01-01.csv", lines, "2024-02-01")
    original_append = landing._append

    def fail_before_file_registration(data, name, df):
        if name == "export_files":
            raise InterruptedError
        original_append(data, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(landing, "_append", fail_before_file_registration)
        zone.land(date(2024, 2, 1))
    files_df = zone.land(date(2024, 2, 1))

    lines_df = read_table(spark, zone.data_dir, "export_lines").join(
        files_df, "file_id"
    )
    assert [row.line_text for row in lines_df.orderBy("line_id").collect()] == lines
