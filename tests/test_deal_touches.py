"""Test contact counts per closed deal, covering edge cases, skewed accounts and shuffle counts."""

import random
import re
from datetime import date

import pytest

from revtally import policy
from revtally.plans.deals import deal_touch_counts
from revtally.reports import contacts
from revtally.storage.scratch import materialize
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
)


def make_deal(deal_id, account_id, created_date, booking_date) -> dict:
    fields = {
        "account_id": account_id,
        "created_date": created_date,
        "booking_date": booking_date,
    }
    return {"deal_id": deal_id, "booking_status": policy.CLOSED_WON, **fields}


def make_contact(activity_id, account_id, activity_date, activity_type) -> tuple:
    return activity_id, account_id, "R1", activity_date, activity_type


def test_non_skewed_accounts_use_one_shuffle_and_no_hash_aggregate(
    spark, data, monkeypatch
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(contacts, "materialize", materialize_spy)

    plans.append(get_physical_plan(deal_touch_counts(session, data.path)))

    count_operators, join_operators = (
        re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE) for plan in plans
    )
    assert [
        count_operators.count(operator)
        for operator in ("Exchange", "Sort", "HashAggregate")
    ] == [1, 2, 0]
    assert "REPARTITION_BY_NUM" in plans[0]
    assert join_operators.count("Exchange") == 2


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_handles_nulls_duplicates_and_skewed_account(request, session, data):
    rng = random.Random(0)
    accounts = [None, "", *["busy"] * 10, *[f"A{n}" for n in range(40)]]
    days = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        *[date(2024, 1, n) for n in range(1, 7)],
    ]
    activity_types = [None, "call", "meeting", "Meeting", "proposal_sent"]
    activities = [
        make_contact(n, *map(rng.choice, (accounts, days, activity_types)))
        for n in range(300)
    ]
    deals = [
        make_deal(n % 150, *map(rng.choice, (accounts, days, days))) for n in range(200)
    ]
    data.add("activity_log", activities + activities[:50])
    data.add("revenue_bookings", deals + deals[:50])

    result = deal_touch_counts(request.getfixturevalue(session), data.path)

    assert_matches_sql(result, "deal_touch_counts", data.path)


def test_handles_null_and_duplicate_activity_ids(spark, data):
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    data.add("activity_log", [make_contact(None, "A", day1, "meeting")] * 2)
    data.add(
        "activity_log",
        [
            make_contact(1, "A", day2, activity_type)
            for activity_type in ("call", "email")
        ],
    )
    data.add(
        "revenue_bookings",
        [make_deal(1, "A", day1, day1), make_deal(2, "A", day2, day2)],
    )

    result = deal_touch_counts(spark, data.path)

    assert_same_rows(
        result.select("deal_id", "touches", "meetings", "last_touch_date"),
        [(1, 0, 1, None), (2, 2, 0, day2)],
    )
