"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from datetime import date

from revtally.plans.catalog import JOBS
from revtally.session import build_session
from revtally.storage.outputs import CSV_OPTIONS

# argparse settings for each supported job parameter.
JOB_OPTIONS = {
    "as_of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "report date as yyyy-mm-dd (default: today)",
    },
    "periods": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "first days of the weeks or months to work on (default: all)",
    },
    "out_dir": {"required": True, "help": "folder for reports, stored tables and logs"},
    "landing_dir": {
        "required": True,
        "help": "folder in which the source systems drop CSV files",
    },
    "minimum_lines": {"type": int, "help": "fewest data lines of a complete file"},
    "files_per_batch": {"type": int, "help": "most input files in one micro-batch"},
    "weeks": {"type": int, "help": "number of weeks to look at"},
    "months": {"type": int, "help": "number of past month ends"},
    "first_run": {"type": date.fromisoformat, "help": "Monday of the first ranking"},
    "strict": {
        "action": "store_true",
        "help": "also report what a missing value would hide",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each job's options from its signature."""
    parser = argparse.ArgumentParser(
        prog="revtally", description="Sales-operations reporting."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        for parameter, option_kwargs in JOB_OPTIONS.items():
            if parameter in inspect.signature(job).parameters:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **option_kwargs
                )
        subparser.add_argument(
            "--save-to", default=None, help="new folder for the job's result"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv", "json"), default="parquet"
        )
    return parser


def main(argv: list[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revtally").setLevel(logging.INFO)
    job, save_to, file_format = (
        arguments.pop(name) for name in ("job", "save_to", "format")
    )
    result_df = JOBS[job](build_session(), **arguments)
    if save_to:
        result_df.write.options(**CSV_OPTIONS).save(save_to, format=file_format)
    else:
        result_df.show(truncate=40)
