"""Generate a small synthetic dataset of edge cases for the tests.

Values are sampled from short lists, so nulls, ties, duplicates, cycles, conflicting versions and
boundary values occur frequently.
"""

from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from revtally.functions import csv_text
from revtally.sources.layouts import LAYOUTS, Layout
from tests.support.tables import DataFolder

REP_IDS = ["R1", "R1", "R1", "R2", "R3", "R4", "R5", "r1", "R1 ", "", "gone", None]
REP_NAMES = ["Ada", "Ada", "Ada", "ADA", " Ada ", "Émile", "Ｚoe", "𝒵oe", "", None]
MANAGER_NAMES = ["Mo", "Mo", "Mo ", "MO", "Nia", "Östen", " ", None]
ACCOUNT_IDS = ["A0"] * 8 + [f"A{n}" for n in range(1, 22)] + ["a1", "A1 ", "", None]
ACCOUNT_NAMES = [
    *[
        "Acme",
        "ACME, Inc.",
        "acme inc",
        " Acne ",
        "Ácme",
        "Brölt AG",
        "Brolt AG",
        "Bolt AG",
    ],
    *["Ox", "O", "Kestrel 7", "Kestrel 77", "𝒵eta", "Zeta", "...", " ", "", None, None],
]
REGIONS = ["NA", "NA", "EMEA", "na", None]
PRODUCTS = ["Stand", "Stand", "Dinner", "stand", None]
INVALID_STATUSES = ["closed won", "Closed Won ", "", None]
STATUSES = ["Closed Won"] * 6 + ["Closed Lost"] * 2 + ["Open", *INVALID_STATUSES]
STAGES = ["Prospecting", "Qualified", "Signed", "signed", None]
ACTIVITY_TYPES = [
    "call",
    "call",
    "meeting",
    "proposal_sent",
    "Meeting",
    " call ",
    "  ",
    None,
]
EVENTS = [
    *[
        "Expo 2022",
        "Expo 2023",
        "Expo 2023",
        " Expo 2024 ",
        "Expo 2024",
        "expo 2024",
        "Expo  2024",
    ],
    *[
        "Forum 2021",
        "Forum 2023",
        "Big Day 2023",
        "Big Day 2024",
        "2023",
        "Expo2023",
        "Expo",
        None,
    ],
]
COUNTERS = [0, 1, 2, 3, 7, 7, 8, 10, 10, 15, 32, 64, 70, 100, 100, 500, 501, -1, None]
AMOUNTS = [
    *[
        0,
        0,
        "0.05",
        "12.50",
        500,
        "500.01",
        1000,
        1000,
        1050,
        1150,
        8000,
        10_000,
        10_500,
    ],
    *[
        "10000.01",
        20_000,
        50_000,
        100_000,
        1_000_000,
        "1000000.01",
        -500,
        "-1000.25",
        None,
        None,
    ],
]
QUOTAS = [0, 500, 1000, 1000, 1000, 8000, 10_000, 62_500, -100, None]
RATES = ["0.08", "0.0725", 0, 1, "1.0001", 8, "-0.01", None]
BOUNDARY_DATES = [
    *[
        "2022-12-31",
        "2023-12-31",
        "2024-01-01",
        "2024-02-29",
        "2024-06-30",
        "2024-07-01",
    ],
    *[
        "2024-09-02",
        "2024-09-03",
        "2024-09-30",
        "2024-10-01",
        "2024-10-02",
        "2024-10-03",
    ],
    *[
        "2024-11-01",
        "2024-11-02",
        "2024-11-03",
        "2024-11-04",
        "2024-12-02",
        "2024-12-31",
    ],
    *["2025-01-01", None, None],
]
MONTH_ENDS = [
    *[
        "2023-11-30",
        "2023-12-31",
        "2024-01-31",
        "2024-02-29",
        "2024-07-31",
        "2024-08-31",
    ],
    *["2024-09-30", "2024-10-31", "2024-10-15", "2024-11-30", None],
]
TIMESTAMPS = [
    datetime(2024, 10, 1) + timedelta(hours=h, microseconds=h)
    for h in (0, 0, 5, 30, 700)
]

# Field values for the CSV files, including deliberately malformed ones.
VALID_FIELDS = {
    csv_text.INT: [
        "7",
        "10",
        "007",
        " 100 ",
        "0",
        "-0",
        "-3",
        '"12"',
        "999999999",
        "",
        " ",
    ],
    csv_text.MONEY: [
        "1000",
        "1500.01",
        "499.5",
        '" 500 "',
        "0",
        "-20.25",
        "106000",
        "",
        '""',
    ],
    csv_text.RATE: ["0.08", "0.0725", "1", "1.0001", "8", "-0.5", ""],
    csv_text.DATE: [
        "2024-01-01",
        "2024-01-08",
        " 2024-01-31",
        "2024-02-29",
        "2023-12-31",
        "",
    ],
    csv_text.BOOLEAN: ["Yes", "no", " YES ", "y", "true", "1", ""],
}
INVALID_FIELDS = [
    *[
        "n/a",
        '"1,250"',
        "1,250",
        "+5",
        "1.",
        ".5",
        "1e3",
        "1.234",
        "1234567890",
        "٣",
        "5\t",
    ],
    *[
        "2023-02-29",
        "2024-1-5",
        "0000-01-01",
        "2024-01-01T00",
        'a"b',
        '"open',
        '"a"b',
        ' "a"',
    ],
]
TEXT_FIELDS = {
    "rep_id": ["R1", "R1", " R1 ", "R2", '"R3"', "r1", ""],
    "account_id": ["A0", "A0", "A1", " A2", "A3", "A4", " "],
    "booking_status": [
        "Closed Won",
        " Closed Won",
        "Closed Won",
        "closed won",
        "Open",
        "",
    ],
    "record_status": ["Active"] * 8 + ["", "test", "Test", " Deleted ", '"Test"'],
}
DEFAULT_TEXT_VALUES = [
    "Ada",
    "Ada",
    "NA",
    "null",
    '"Acme, ""A"" Inc."',
    '""""',
    "#1\\",
    "\tÉ ",
    "",
    '","',
]


def write_edge_case_tables(root: Path, seed: int = 0) -> DataFolder:
    """Create a data folder populated with edge-case tables and CSV exports."""
    folder = DataFolder(root)
    for name, rows in generate_edge_case_rows(seed).items():
        folder.add(name, rows)
    _add_export_files(folder, Random(seed))
    return folder


def generate_edge_case_rows(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for each typed table, keyed by table name."""
    rng = Random(seed)
    days = BOUNDARY_DATES + [
        date(2024, 12, 1) - timedelta(rng.randrange(150)) for _ in range(25)
    ]
    weeks = [
        date(2024, 12, 2) - timedelta(weeks=n)
        for n in (0, 1, 2, 3, 4, 5, 8, 9, 14, 99, 100)
    ]
    weeks += ["2024-11-03", "2024-11-05", "2023-01-01", None]
    roster_ids = ["R1", "R2", "R3", "R4", "R5", "r1", ""] + [f"P{n}" for n in range(20)]
    retired_ids = ACCOUNT_IDS[12:-1] + [f"X{n}" for n in range(12)]
    deal_ids = list(range(-2, 170))

    def sample_rows(size: int, *choices: list, with_ids: bool = False) -> list[tuple]:
        rows = [tuple(map(rng.choice, choices)) for _ in range(size)]
        rows = [(row_id, *row) for row_id, row in enumerate(rows)] if with_ids else rows
        rows += rng.choices(rows, k=size // 6)
        return rng.sample(rows, len(rows))

    def make_ids(prefix: str) -> list[str]:
        return [f"{prefix}{n}" for n in range(30)]

    tables = {
        "reps": [
            (
                rep_id,
                *map(
                    rng.choice,
                    (REP_NAMES, [*roster_ids, "gone", None], MANAGER_NAMES, REGIONS),
                ),
            )
            for rep_id in roster_ids
        ],
        "rep_activity": sample_rows(
            220, REP_IDS, REP_NAMES, MANAGER_NAMES, weeks, *[COUNTERS] * 4, AMOUNTS
        ),
        "activity_log": sample_rows(
            110,
            ACCOUNT_IDS[5:],
            REP_IDS,
            days,
            ACTIVITY_TYPES,
            ["a,\nb", None],
            TIMESTAMPS,
            with_ids=True,
        ),
        "revenue_bookings": sample_rows(
            *(
                300,
                deal_ids,
                ACCOUNT_IDS + ["X1"],
                REP_IDS,
                REP_NAMES,
                MANAGER_NAMES,
                REGIONS,
                PRODUCTS,
            ),
            *(days, days, AMOUNTS, STATUSES, STAGES, [*TIMESTAMPS, None]),
        ),
        "deal_updates": sample_rows(
            *(
                200,
                deal_ids[::3],
                [False] * 6 + [True],
                ACCOUNT_IDS,
                REP_IDS,
                days,
                AMOUNTS,
                STATUSES,
            ),
            *(STAGES, TIMESTAMPS, TIMESTAMPS),
            with_ids=True,
        ),
        "sponsorship_export": sample_rows(
            *(
                110,
                ACCOUNT_IDS * 2 + make_ids("S"),
                ACCOUNT_NAMES + make_ids("Sponsor no. ") * 2,
            ),
            *(
                ["Entry", None],
                EVENTS,
                AMOUNTS,
                COUNTERS,
                ["Yes", "no", None],
                REGIONS,
                COUNTERS,
            ),
        ),
        "booked_accounts": sample_rows(
            70,
            ACCOUNT_IDS * 2 + make_ids("B"),
            ACCOUNT_NAMES + make_ids("Sponsor nr. "),
            AMOUNTS,
        ),
        "forecasting_data": sample_rows(
            150,
            REP_IDS,
            REP_NAMES,
            MANAGER_NAMES,
            MONTH_ENDS,
            *[AMOUNTS] * 3,
            PRODUCTS,
            REGIONS,
        ),
        "commission_quota": sample_rows(
            170, REP_IDS, REP_NAMES, MANAGER_NAMES, MONTH_ENDS, QUOTAS, AMOUNTS, RATES
        ),
        "account_redirects": sample_rows(
            26, retired_ids, [*retired_ids, "A0", None], BOUNDARY_DATES[-4:]
        ),
    }
    tables["account_redirects"] += [
        ("A1", "A1", None),
        ("A2", "A3", None),
        ("A3", "A2", None),
    ]
    return tables


def _generate_csv_line(layout: Layout, rng: Random) -> str:
    fields = [
        rng.choice(
            VALID_FIELDS.get(field_type) or TEXT_FIELDS.get(name, DEFAULT_TEXT_VALUES)
        )
        for name, field_type in layout.fields.items()
    ]
    fault_draw = rng.random()
    if fault_draw < 0.2:
        fields[rng.randrange(len(fields))] = rng.choice(INVALID_FIELDS)
    elif fault_draw < 0.3:
        return rng.choice(
            ["", " ", layout.header, f"{layout.header} ", ",".join(fields[1:])]
        )
    return ",".join(fields)


def _add_export_files(folder: DataFolder, rng: Random) -> None:
    weeks = [date(2024, 1, 1) + timedelta(weeks=n) for n in range(7)]
    months = [date(2024, month, 1) for month in range(1, 8)]
    for layout in LAYOUTS:
        is_weekly = layout.name in ("rep_activity", "sponsorship_export")
        for period in rng.sample(weeks if is_weekly else months, 6):
            lines = []
            for _ in range(rng.choice([1, 1, 2, 3])):
                size = rng.choice([0, 6, 25, 25, 30])
                new_lines = [_generate_csv_line(layout, rng) for _ in range(size)]
                lines = new_lines and new_lines + new_lines[:2] + lines[:10]
                folder.deliver(
                    layout, period, lines, rng.choice([-5, -5, 0, 0, 1, None])
                )
    folder.deliver("payroll", "2024-01-01", ["a,b"])
    folder.deliver("payroll", "2024-01-01", ["a,c"])
    folder.add_lines(999, ["of,no,listed,file"])
