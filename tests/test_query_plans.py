"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from revtally.operators import hot_keys
from revtally.operators.joins import lookup_join, salted_lookup_join
from revtally.plans.catalog import JOBS
from tests.support.compare import get_physical_plan


@pytest.fixture
def plan(cramped, sample_root):
    """Return a function that gets a job's physical plan, with auto-broadcast off and no hot keys."""
    session = cramped.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda job: get_physical_plan(
        JOBS[job](session, str(sample_root / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("kpi_weekly_rollup", "GreaterThanOrEqual(week_start_date,2024-11-04)"),
        ("quiet_reps", "GreaterThanOrEqual(booking_date,2024-07-01)"),
        ("consistent_performers", "LessThan(quota_month,2025-01-01)"),
        ("bookings_monthly", "EqualTo(booking_status,Closed Won)"),
    ],
)
def test_filters_are_pushed_down(plan, job, pushed):
    assert any(
        pushed in filters for filters in re.findall("PushedFilters: .*", plan(job))
    )


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        ("kpi_wow_trend", 1),
        ("bookings_three_way_tieout", 1),
        ("kpi_weekly_rollup", 2),
        ("reconcile_sources", 3),
    ],
)
def test_partitioning_is_reused_to_avoid_extra_shuffles(plan, job, shuffles):
    assert len(re.findall(r"^\(\d+\) Exchange", plan(job), re.MULTILINE)) == shuffles


@pytest.mark.parametrize(
    "job", ["kpi_team_rank", "bookings_team_share", "account_revenue_concentration"]
)
def test_global_metrics_avoid_single_partition_and_cross_join(plan, job):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin", plan(job))


def test_activity_log_notes_column_is_pruned(plan):
    assert "notes" not in plan("stale_open_deals")


def test_lookup_join_triggers_aqe_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) as key", "hash(id)"
    )

    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])

    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_all_hot_keys_are_salted_when_list_limit_is_exceeded(cramped, monkeypatch):
    monkeypatch.setattr(hot_keys, "_MAX_LISTED_KEYS", 1)
    skewed_df = cramped.range(0, 2000, 1, 20).selectExpr(
        "if(id < 1990, id % 5, id) as key", "id"
    )
    lookup_df = cramped.range(3000).selectExpr("id as key", "-id as entry")

    joined_df = salted_lookup_join(skewed_df, lookup_df, ["key"])

    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 2000 and all(row.entry == -row.key for row in rows)
    assert all(
        len({row.task for row in rows if row.key == key}) > 1 for key in range(5)
    )


def test_fuzzy_matches_for_common_name_span_multiple_partitions(cramped, data):
    data.add("sponsorship_export", [(f"S{n}", "Acme") for n in range(30)])
    data.add("booked_accounts", [(f"B{n}", "Acne") for n in range(20)])

    matches_df = JOBS["match_orphan_accounts"](cramped, data.path)

    rows = matches_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 600
    assert len({row.task for row in rows}) > 1


def test_weekly_trend_does_not_rescan_source(plan):
    assert "rep_activity" not in plan("kpi_wow_trend")
