"""Test the command-line interface."""

import inspect
from pathlib import Path

import pytest

from revtally import cli
from revtally.plans.catalog import JOBS


def test_runs_job_with_options_and_saves_result(data, tmp_path):
    weeks = ["2024-01-01", "2024-01-08"]
    data.add("rep_activity", [("R1", " Ada", "Mo", week, 8, 1, 1, 2) for week in weeks])
    options = [
        "--data-dir",
        data.path,
        "--as-of",
        "2024-01-15",
        "--weeks",
        "1",
        "--format",
        "csv",
    ]

    cli.main(["kpi_weekly_short", *options, "--save-to", str(tmp_path / "result")])

    (csv_file,) = Path(tmp_path, "result").glob("*.csv")
    header, row = csv_file.read_text().splitlines()
    assert header.startswith("rep_id,rep_name,")
    assert row == "R1, Ada,Mo,8,1,1,2,25.0,2024-01-08"


def test_job_that_writes_output_requires_out_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["weekly_report_run", "--data-dir", "tables"])

    assert "--out-dir" in capsys.readouterr().err


def test_all_jobs_are_documented_in_help_and_readme():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text("utf-8")
    usage = cli.build_parser().format_help()

    for name, job in JOBS.items():
        assert inspect.getdoc(job) and name in usage and f"`{name}`" in readme
