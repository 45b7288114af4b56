"""Tests for the tables and logs that stateful jobs persist, and how reruns update them."""

import json
from datetime import date
from pathlib import Path

import pytest

from revtally.plans import activity, deals, ingest, quality
from revtally.plans.catalog import JOBS
from revtally.sources import layouts
from revtally.storage.tables import read_stored_table
from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, values


def figures(out_dir: str, name: str) -> list:
    files = sorted(Path(out_dir, "figures", name).glob("*.json"))
    return [json.loads(file.read_text()) for file in files]


def make_won_deal(deal_id: int, booking_date: str, value: int, **overrides) -> dict:
    booking = {
        "booking_date": booking_date,
        "booking_value": value,
        "booking_status": "Closed Won",
    }
    return {"deal_id": deal_id, "rep_id": "R1", **booking, **overrides}


def test_incremental_merge_matches_full_merge(spark, data, out_dir):
    rows = generate_edge_case_rows(seed=1)
    data.add("revenue_bookings", rows["revenue_bookings"])
    for batch in (rows["deal_updates"][:120], rows["deal_updates"][120:], []):
        data.add("deal_updates", batch)
        merged_df = deals.merge_deal_updates(spark, data.path, out_dir=out_dir)
        assert_matches_sql(merged_df, "merge_deal_updates", data.path)

    first_metrics, _, rerun_metrics = figures(out_dir, "merge_deal_updates")
    assert all(
        first_metrics[metric] for metric in ("inserted", "updated", "deleted", "stale")
    )
    assert (
        rerun_metrics["inserted"]
        == rerun_metrics["updated"]
        == rerun_metrics["deleted"]
        == 0
    )


def test_restatement_rewrites_only_changed_months(spark, data, out_dir):
    data.add(
        "revenue_bookings",
        [make_won_deal(n, f"2024-0{n}-10", 100 * n) for n in (1, 2, 3)],
    )
    assert deals.restate_changed_months(spark, data.path, out_dir=out_dir).isEmpty()
    table_path = Path(out_dir, "tables", "monthly_bookings")
    initial_segments = set(table_path.glob("segment-*"))
    update_fields = {"update_id": 1, "is_delete": False, "changed_at": "2024-04-01"}
    data.add("deal_updates", [make_won_deal(2, "2024-03-02", 250, **update_fields)])

    restated_df = deals.restate_changed_months(spark, data.path, out_dir=out_dir)

    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    assert values(restated_df, "booking_month", "value_change") == {
        february: -200,
        march: 250,
    }
    expected = [("R1", january, 1, 100), ("R1", march, 2, 550)]
    assert_same_rows(read_stored_table(spark, str(table_path)), expected)
    (new_segment,) = set(table_path.glob("segment-*")) - initial_segments
    assert_same_rows(spark.read.parquet(str(new_segment)), expected[1:])


def test_quota_upsert_is_idempotent(spark, data, out_dir):
    data.add(
        "commission_quota",
        [(rep, "", "", "2024-01-31", 5, 5, 0) for rep in ("R1", "R2")],
    )
    lines = [
        f"{rep},,,2024-01-31,{n},,," for n, rep in enumerate(["R2", "R3", "R3", ""], 1)
    ]
    data.deliver(layouts.COMMISSION_QUOTA, "2024-01-01", lines)

    for _ in range(2):
        quota_df = ingest.upsert_commission_quota(spark, data.path, out_dir=out_dir)
        assert_same_rows(
            quota_df.select("rep_id", "monthly_quota", "origin"),
            [("R1", 5, "kept"), ("R2", 1, "updated"), ("R3", 3, "inserted")],
        )
    assert spark.read.parquet(f"{out_dir}/exceptions/quotas_without_key").count() == 1


def test_rank_backfill_rebuilds_only_requested_periods(spark, data, out_dir):
    def make_activity_row(rep_id: str, value: int) -> dict:
        return {
            "rep_id": rep_id,
            "week_start_date": "2024-01-01",
            "booking_value": value,
        }

    data.add("rep_activity", [make_activity_row("R1", 10)])
    activity.kpi_rank_backfill(spark, data.path, out_dir=out_dir)
    data.add("rep_activity", [make_activity_row("R2", 20)])

    periods = [date(2024, 1, 15)]
    rankings_df = activity.kpi_rank_backfill(
        spark, data.path, periods=periods, out_dir=out_dir
    )

    assert_same_rows(
        rankings_df.filter("rep_id = 'R1'").selectExpr(
            "day(run_date)", "org_rank", "rank_gain"
        ),
        [(8, 1, None), (15, 2, 0), (22, 1, 0), (29, 1, 0)],
    )
    with pytest.raises(ValueError, match="Mondays"):
        activity.kpi_rank_backfill(spark, data.path, periods=[date(2024, 1, 16)])


@pytest.mark.parametrize(
    ("job", "table"),
    [("validation_gate", "verdicts"), ("rep_team_history", "team_history")],
)
def test_full_refresh_overwrites_existing_table(
    spark, awkward, data, out_dir, job, table
):
    for data_dir in (awkward.path, data.path):
        JOBS[job](spark, data_dir, out_dir=out_dir)

        assert_matches_sql(
            read_stored_table(spark, f"{out_dir}/tables/{table}"), job, data_dir
        )


def test_routed_deals_are_partitioned_by_route(spark, awkward, out_dir):
    routed_df = quality.route_unmatched_deals(spark, awkward.path, out_dir=out_dir)

    for route in ("matched", "no_quota", "no_bookings"):
        partition_df = spark.read.parquet(
            f"{out_dir}/reports/deal_routes/route={route}"
        )
        assert_same_rows(
            partition_df, routed_df.filter(routed_df.route == route).drop("route")
        )


def test_range_failures_are_counted_per_check(spark, data, out_dir):
    rows = [
        {"calls_made": calls, "deals_closed": 99} for calls in (-1, 0, 10, 11, None)
    ]
    data.add("rep_activity", rows)
    ranges = {"calls_made": (0, 10), "deals_closed": (0, None)}

    checked_df = quality.check_ranges(spark, data.path, ranges=ranges, out_dir=out_dir)

    assert checked_df.count() == 5
    assert figures(out_dir, "range_failures") == [{"calls_made": 2, "deals_closed": 0}]


@pytest.mark.parametrize(
    ("job", "log", "entries"),
    [
        ("exception_log", "exceptions/files/*", "count(distinct line_id)"),
        ("validation_gate", "alerts/held_deliveries", "count_if(verdict = 'hold')"),
        (
            "sponsorship_reconciliation_report",
            "exceptions/revenue_flags",
            "count_if(flag != 'ok')",
        ),
        ("check_ranges", "exceptions/activity_out_of_range", "count_if(flagged)"),
        (
            "resolve_deprecated_accounts",
            "exceptions/redirect_loops",
            "count_if(hops is null)",
        ),
        ("stage_row_counts", "alerts/stage_row_counts", "count_if(abs(delta_pct) > 5)"),
        (
            "inner_join_loss_audit",
            "exceptions/unmatched_accounts/*",
            "sum(row_count) filter (where fate != 'matched')",
        ),
    ],
)
def test_rerun_does_not_duplicate_log_entries(
    spark, awkward, out_dir, job, log, entries
):
    for _ in range(2):
        result_df = JOBS[job](spark, awkward.path, out_dir=out_dir)

    (expected_count,) = result_df.selectExpr(entries).first()
    assert spark.read.parquet(f"{out_dir}/{log}").count() == expected_count > 0


def test_reps_missing_activity_or_quota_are_logged(spark, data, out_dir):
    data.add("rep_activity", [{"rep_id": "R1"}, {"rep_id": "R2"}])
    data.add(
        "commission_quota", [(rep, "", "", "2024-01-31", 5) for rep in ("R2", "R3")]
    )

    quality.activity_quota_join(spark, data.path, out_dir=out_dir)

    log_df = spark.read.parquet(f"{out_dir}/exceptions/unmatched_reps")
    assert values(log_df, "rep_id", "reason") == {"R1": "no_quota", "R3": "no_activity"}


def test_revenue_with_null_account_id_or_redirect_loop_is_logged(spark, data, out_dir):
    data.add("booked_accounts", [("A1", "", 1), ("A2", "", 2), (None, "", 3)])
    data.add("account_redirects", [("A1", "A1"), ("A2", "A3")])

    JOBS["reconcile_resolved_accounts"](spark, data.path, out_dir=out_dir)

    log_df = spark.read.parquet(f"{out_dir}/exceptions/unresolvable_revenue")
    assert values(log_df, "amount", "reason") == {1: "redirect_loop", 3: "null_id"}
