"""Test column expressions against exact arithmetic and calendar boundaries."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from revtally import policy
from revtally.functions import periods
from revtally.functions.arithmetic import percent, rounded_quotient
from revtally.functions.membership import is_in
from revtally.functions.sales import activity_flag
from tests.support.tables import make_df


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    scaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(-scaled if value < 0 else scaled, 10**places)


def make_rounding_tie_cases() -> list[tuple[Decimal, Decimal]]:
    """Generate (part, whole) amounts of varying magnitude to test percentage rounding.

    Includes pairs on or one cent away from a rounding tie, plus random pairs.
    """
    rng, cents = Random(1), []
    for _ in range(400):
        unit = rng.randrange(1, 10 ** rng.randrange(1, 14))
        tie = (2 * rng.randrange(-9000, 9000) + 1) * unit * rng.choice([1, 10])
        cents += [
            (tie + offset, 20_000 * unit * rng.choice([1, -1])) for offset in (-1, 0, 1)
        ]
        cents.append((rng.randrange(-(10**18), 10**18), rng.randrange(1, 10**6)))
        cents.append((rng.randrange(-(10**7), 10**7), rng.randrange(1, 10**7)))
    return [
        (Decimal(part).scaleb(-2), Decimal(whole).scaleb(-2)) for part, whole in cents
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_percent_and_quotient_round_the_exact_value(spark, places):
    df = make_df(
        spark, "part decimal(28,2), whole decimal(28,2)", make_rounding_tie_cases()
    )
    rounded_cols = (
        percent("part", "whole", places),
        rounded_quotient("part", "whole", places),
    )

    for part, whole, percentage, quotient in df.select("*", *rounded_cols).collect():
        exact = Fraction(part) / Fraction(whole)
        assert percentage == float(round_half_away_from_zero(100 * exact, places))
        assert quotient == round_half_away_from_zero(exact, places)


def test_percent_of_counts(spark):
    rows = [
        (2, 64),
        (-2, 64),
        (1, 0),
        (None, 1),
        (1, None),
        (-1, 10**9),
        (2**62, 2**62),
    ]
    percent_df = make_df(spark, "part bigint, whole bigint", rows).select(
        percent("part", "whole")
    )

    actual = [repr(percentage) for (percentage,) in percent_df.collect()]
    assert actual == ["3.13", "-3.13", "None", "None", "None", "0.0", "100.0"]


@pytest.mark.parametrize(
    ("bands", "outcomes"),
    [
        (
            policy.PERFORMANCE_BANDS,
            {15: "High", 14.99: "On", 8: "On", 7.99: "Needs", None: "Needs"},
        ),
        (
            policy.ATTAINMENT_BANDS,
            {100: "On", 99.99: "At", 80: "At", 79.99: "Below", None: "Below"},
        ),
        (
            policy.VARIANCE_BANDS,
            {10000.01: "Large", 10000: "Minor", 500.01: "Minor", 500: "Reconciled"},
        ),
        (
            policy.STALENESS_BANDS,
            {61: "Stale >60", 60: "Stale 30", 31: "Stale 30", 30: "Active"},
        ),
        (
            policy.COMMISSION_TIERS,
            {100000: "0.12", 50000: "0.09", 20000: "0.06", -1: "0.04"},
        ),
        (
            policy.FORECAST_ACCURACY_BANDS,
            {5: "Accurate", 5.01: "Accept", 15: "Accept", None: "Inacc"},
        ),
        (
            policy.COMMISSION_STATUS_BANDS,
            {92.5: "Below", 97.8: "On", 105: "On", 106.7: "Over"},
        ),
    ],
)
def test_bands_classify_boundary_values(spark, bands, outcomes):
    df = make_df(spark, "number decimal(18,2)", [(number,) for number in outcomes])

    for (band,), prefix in zip(
        df.select(bands.of("number")).collect(), outcomes.values()
    ):
        assert str(band).startswith(prefix)


def test_activity_at_exactly_seventy_percent_is_not_flagged(spark):
    df = make_df(spark, "calls bigint, before bigint", [(63, 90), (62, 90), (5, None)])

    flags = [flag for (flag,) in df.select(activity_flag("calls", "before")).collect()]
    assert flags == [
        policy.ACTIVITY_NORMAL,
        policy.ACTIVITY_DROP,
        policy.ACTIVITY_NORMAL,
    ]


def test_period_filters_are_start_inclusive_and_end_exclusive(spark):
    days = [
        "2023-09-30",
        "2023-10-01",
        "2023-12-31",
        "2024-01-01",
        "2024-12-31",
        "2025-01-01",
    ]
    df = make_df(spark, "day date", [(day,) for day in [*days, None]])

    def filter_days(condition) -> list[str]:
        return [str(row.day) for row in df.filter(condition).collect()]

    assert filter_days(periods.in_quarter("day", date(2024, 3, 31), -1)) == days[1:3]
    assert filter_days(periods.in_year("day", date(2024, 3, 31))) == days[3:5]
    assert filter_days(periods.in_last_weeks("day", date(2024, 1, 29), 4)) == days[3:]
    assert filter_days(is_in("day", [date(2024, 1, 1)])) == ["2024-01-01"]
    assert filter_days(is_in("day", [])) == []
