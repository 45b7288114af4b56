"""Reports on the activity log: contacts per deal, reporting gaps and account coverage."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import coalesce_zero
from revtally.functions.periods import month_start, quarter_start, week_start
from revtally.functions.sales import count_contacts, has_dropped, is_closed
from revtally.operators.hot_keys import HotKeys
from revtally.operators.joins import salted_lookup_join
from revtally.session import get_shuffle_partitions
from revtally.storage.scratch import materialize, materialize_with_metrics

REP_WEEK_KEYS = ["rep_id", "week_start_date"]
DEAL_INTERVAL_KEYS = ["account_id", "created_date", "booking_date"]
# A coverage sketch keeps 2^14 hashes: exact up to that many accounts, within about 1% above that.
COVERAGE_SKETCH_BITS = 14
# Tracking this many accounts keeps the frequent-items sketch's error below 0.4% of its row count.
MAX_TRACKED_ACCOUNTS = 750


def _deduplicate_contacts(
    activity_log: DataFrame, *columns: str, within: str | None = None
) -> DataFrame:
    """Deduplicate contacts on `activity_id`, `activity_date` and `columns`, dropping null dates.

    `within` optionally names one of `columns` to partition by; it must have no hot keys. Duplicates
    are then removed with a window ordered by date and `columns`, so a downstream window with the
    same partitioning and ordering reuses the shuffle and sort.
    """
    contacts = activity_log.dropna(subset="activity_date").select(
        "activity_id", "activity_date", *columns
    )
    if within is None:
        return contacts.distinct()
    dedup_window = Window.partitionBy(within).orderBy(
        "activity_date", *columns, "activity_id"
    )
    is_first_occurrence = F.row_number().over(dedup_window) == F.rank().over(
        dedup_window
    )
    return (
        contacts.withColumn("first_copy", is_first_occurrence)
        .filter("first_copy")
        .drop("first_copy")
    )


def aggregate_weekly_contacts(contacts: DataFrame) -> DataFrame:
    """Count distinct contacts by type and distinct accounts per rep and `week_start_date`."""
    count_exprs = {
        "activities": F.count("*"),
        "calls": count_contacts("call"),
        "meetings": count_contacts("meeting"),
        "proposals": count_contacts("proposal_sent"),
    }
    return (
        contacts.select(*REP_WEEK_KEYS, "account_id", "activity_id", "activity_type")
        .distinct()
        .groupBy(*REP_WEEK_KEYS, "account_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy(REP_WEEK_KEYS)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.count("account_id").alias("accounts"),
        )
    )


def count_deal_touches(bookings: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Count the contacts with each closed deal's account from creation to close, inclusive.

    A range join of deals to contacts would be quadratic for a hot account. Instead, this computes
    running totals per account and subtracts the total before each interval's first day from the
    total on its last day.
    """
    closed_deals = bookings.filter(is_closed()).select(
        "deal_id", "account_id", "booking_status", "created_date", "booking_date"
    )
    intervals = closed_deals.filter(
        F.col("created_date") <= F.col("booking_date")
    ).selectExpr(
        "account_id", "created_date as activity_date", "booking_date as other_end"
    )
    timeline = (
        activity_log.select(
            "activity_id", "account_id", "activity_date", "activity_type"
        )
        .unionByName(intervals, allowMissingColumns=True)
        .filter(F.isnotnull("account_id"))
    )
    interval_counts = HotKeys(timeline, ["account_id"]).apply(
        timeline,
        ordinary=_count_contacts_per_interval,
        hot=partial(_count_contacts_per_interval, busy=True),
    )
    return salted_lookup_join(
        closed_deals, materialize(interval_counts), DEAL_INTERVAL_KEYS
    ).select(
        *closed_deals.columns,
        *[
            coalesce_zero(F.col(name)).alias(name)
            for name in ("touches", "meetings", "proposals")
        ],
        "last_touch_date",
    )


def _count_contacts_per_interval(timeline: DataFrame, busy: bool = False) -> DataFrame:
    """Count the contacts in each distinct deal interval, omitting intervals with none.

    For non-skewed accounts, all steps share one shuffle. Set `busy` for hot accounts: their rows
    are pre-aggregated in parallel to distinct days and intervals, so the window partition size is
    bounded by the date range rather than the row count.
    """
    count_exprs = {
        "touches": F.count("activity_id"),
        "meetings": count_contacts("meeting"),
        "proposals": count_contacts("proposal_sent"),
    }
    event_date = F.col("activity_date")
    other_end = F.col("other_end")
    sign = F.col("sign")
    event_keys = ["sign", "other_end", "account_id"]
    if busy:
        events = _deduplicate_contacts(
            _explode_interval_bounds(timeline), *event_keys, "activity_type"
        )
        events = events.groupBy(event_date, *event_keys).agg(
            *[expr.alias(name) for name, expr in count_exprs.items()]
        )
        total_exprs, is_contact = {name: F.sum(name) for name in count_exprs}, F.col(
            "touches"
        ) > 0
    else:
        # Each task sorts twice, so halve the partition size; an explicit count stops AQE coalescing.
        num_partitions = 2 * get_shuffle_partitions(timeline.sparkSession)
        events = _explode_interval_bounds(
            timeline.repartition(num_partitions, "account_id")
        )
        events = _deduplicate_contacts(
            events, *event_keys, "activity_type", within="account_id"
        )
        total_exprs, is_contact = count_exprs, F.isnotnull("activity_id")
    account_window = Window.partitionBy("account_id").orderBy(event_date, sign)
    running_window = account_window.rowsBetween(Window.unboundedPreceding, 0)
    running_columns = [
        expr.over(running_window).alias(name) for name, expr in total_exprs.items()
    ]
    running_columns.append(
        F.max(F.when(is_contact, event_date)).over(running_window).alias("latest")
    )
    start = F.least(event_date, other_end)
    end = F.greatest(event_date, other_end)
    last_contact = F.col("latest")
    interval_window = Window.partitionBy(DEAL_INTERVAL_KEYS).orderBy(sign)
    return (
        events.select(
            *event_keys,
            start.alias("created_date"),
            end.alias("booking_date"),
            *running_columns,
        )
        .filter(sign != 0)
        .withColumns(
            {
                name: F.col(name) - F.lag(name).over(interval_window)
                for name in count_exprs
            }
        )
        .filter((sign == 1) & (F.greatest(*count_exprs) > 0))
        .withColumn(
            "last_touch_date",
            F.when(last_contact >= F.col("created_date"), last_contact),
        )
        .select(*DEAL_INTERVAL_KEYS, *count_exprs, "last_touch_date")
    )


def _explode_interval_bounds(timeline: DataFrame) -> DataFrame:
    """Explode each interval into a start row (`sign` -1) and an end row (`sign` 1).

    Contacts get `sign` 0, so on the same day they sort after starts and before ends.
    """
    event_date = F.col("activity_date")
    other_end = F.col("other_end")
    is_end = F.col("sign") == 1
    signs = F.when(other_end.isNull(), F.lit([0])).otherwise(F.lit([-1, 1]))
    return timeline.withColumn("sign", F.explode(signs)).withColumns(
        {
            "activity_date": F.when(is_end, other_end).otherwise(event_date),
            "other_end": F.when(is_end, event_date).otherwise(other_end),
        }
    )


def detect_tracking_failures(
    activity_log: DataFrame,
    baseline_weeks: int = 4,
    drop_fraction: Decimal = policy.ACTIVITY_DROP_FRACTION,
) -> DataFrame:
    """Count contacts per activity type and week, flagging sharp drops from the trailing average.

    Weeks with no contacts of a type are filled with zero, since those are the worst failures.
    """
    weekly_counts, metrics = materialize_with_metrics(
        _deduplicate_contacts(activity_log, "activity_type")
        .groupBy(
            F.lower(F.trim("activity_type")).alias("activity_type"),
            week_start("activity_date").alias("week_start"),
        )
        .agg(F.count("*").alias("activities"))
        .filter(F.col("activity_type") != ""),
        last_week=F.max("week_start").cast("string"),
    )
    type_window = Window.partitionBy("activity_type").orderBy("week_start")
    fill_end = F.coalesce(
        F.date_sub(F.lead("week_start").over(type_window), 7),
        F.lit(metrics["last_week"]).cast("date"),
    )
    activities = F.col("activities")
    filled_counts = (
        weekly_counts.withColumn(
            "weeks", F.sequence("week_start", fill_end, F.expr("interval 7 days"))
        )
        .select(
            "activity_type",
            activities,
            F.posexplode("weeks").alias("offset", "week_start"),
        )
        .withColumn("activities", F.when(F.col("offset") == 0, activities).otherwise(0))
    )
    baseline_window = type_window.rowsBetween(-baseline_weeks, -1)
    has_full_baseline = F.count("*").over(baseline_window) == baseline_weeks
    baseline_total = F.when(has_full_baseline, F.sum(activities).over(baseline_window))
    alert = has_dropped(activities * baseline_weeks, baseline_total, drop_fraction)
    return filled_counts.select(
        "activity_type",
        "week_start",
        activities,
        (baseline_total / baseline_weeks).alias("baseline"),
        alert.eqNullSafe(True).alias("alert"),
    )


def find_reporting_gaps(
    weekly_activity: DataFrame, activity_log: DataFrame
) -> DataFrame:
    """Find gaps between each rep's weekly reports and count the contacts logged during each gap.

    Each gap is exploded to one row per week, so the log can be matched with an equi-join and only
    the few contacts inside a gap need deduplicating.
    """
    week = F.col("week")
    prev_reported_week = F.lag(week).over(Window.partitionBy("rep_id").orderBy(week))
    gaps = materialize(
        weekly_activity.select("rep_id", week_start("week_start_date").alias("week"))
        .dropna()
        .distinct()
        .select(
            "rep_id",
            F.date_add(prev_reported_week, 7).alias("first_week"),
            F.date_sub(week, 7).alias("last_week"),
            (F.datediff(week, prev_reported_week) / 7 - 1)
            .cast("int")
            .alias("weeks_missing"),
        )
        .filter(F.col("weeks_missing") > 0)
    )
    gap_keys = ["rep_id", "first_week"]
    week_starts = F.sequence("first_week", "last_week", F.expr("interval 7 days"))
    missing_weeks = gaps.select(*gap_keys, F.explode(week_starts).alias("week"))
    contacts = activity_log.select(
        "rep_id", week_start("activity_date").alias("week"), "activity_id"
    )
    logged_counts = (
        salted_lookup_join(
            contacts, materialize(missing_weeks), ["rep_id", "week"], "inner"
        )
        .groupBy(gap_keys)
        .agg(F.count_distinct("activity_id").alias("logged_activities"))
    )
    return gaps.join(logged_counts, gap_keys, "left").fillna({"logged_activities": 0})


def find_underreported_weeks(
    weekly_activity: DataFrame, activity_log: DataFrame
) -> DataFrame:
    """Find reported weeks in which a rep logged more calls, meetings or proposals than reported.

    A null or negative counter is treated as unknown and is not compared.
    """
    counter_types = {
        "calls_made": "call",
        "meetings_booked": "meeting",
        "proposals_sent": "proposal_sent",
    }
    reported_counts = weekly_activity.groupBy(
        "rep_id", week_start("week_start_date").alias("week_start")
    ).agg(
        *[
            F.sum(F.when(F.col(name) >= 0, F.col(name))).alias(name)
            for name in counter_types
        ]
    )
    reportable_contacts = activity_log.filter(
        F.col("activity_type").isin(*counter_types.values())
    )
    logged_counts = (
        _deduplicate_contacts(reportable_contacts, "rep_id", "activity_type")
        .groupBy("rep_id", week_start("activity_date").alias("week_start"))
        .agg(
            *[
                count_contacts(activity_type).alias(f"{name}_in_log")
                for name, activity_type in counter_types.items()
            ]
        )
    )
    shortfall = sum(
        F.greatest(F.col(f"{name}_in_log") - F.col(name), F.lit(0))
        for name in counter_types
    )
    return (
        reported_counts.join(logged_counts, ["rep_id", "week_start"])
        .withColumn("unreported_contacts", shortfall)
        .filter(F.col("unreported_contacts") > 0)
    )


def build_monthly_coverage_sketches(
    activity_log: DataFrame, months: list[date] | None = None
) -> DataFrame:
    """Compute the row count and a theta sketch of contacted accounts per activity type and month.

    A theta sketch keeps the smallest hashes, so it depends only on the set of accounts and is
    unaffected by row order or duplicates.
    """
    contacts = activity_log.dropna(subset=["account_id", "activity_date"])
    if months is not None:
        in_range = F.col("activity_date").between(
            min(months), F.last_day(F.lit(max(months)))
        )
        contacts = contacts.filter(in_range & month_start("activity_date").isin(months))
    # Hash first so that empty-string IDs are counted; the sketch would otherwise skip them.
    account_sketch = F.theta_sketch_agg(F.xxhash64("account_id"), COVERAGE_SKETCH_BITS)
    return contacts.groupBy(
        "activity_type", month_start("activity_date").alias("month")
    ).agg(F.count("*").alias("log_rows"), account_sketch.alias("accounts"))


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts per month, per quarter and overall by merging monthly sketches."""
    period_starts = {
        "month": F.col("month"),
        "quarter": quarter_start("month"),
        "all": F.lit(None),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    merged_sketch = F.theta_union_agg("accounts", COVERAGE_SKETCH_BITS)
    return (
        sketches.select("*", F.inline(F.array(periods)))
        .groupBy("activity_type", "grain", "period_start")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            F.theta_sketch_estimate(merged_sketch).alias("approx_accounts"),
        )
    )


def find_most_contacted_accounts(
    activity_log: DataFrame, reps: DataFrame, min_share: float = 0.05
) -> DataFrame:
    """Find accounts with at least `min_share` of a team's contacts, with approximate counts.

    Each rep's contacts are aggregated into a fixed-size frequent-items sketch before the join, and
    the sketches are merged per manager. There are no false negatives, but accounts up to one
    percentage point below `min_share` may be included.
    """
    error_margin = 0.005
    if min_share <= 2 * error_margin:
        raise ValueError("the share must be above the sketch's margin of error of 1%")
    max_tracked = F.lit(MAX_TRACKED_ACCOUNTS)
    top_k = F.lit(int(1 / (min_share - 2 * error_margin)) + 1)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("account_id"), max_tracked
    )
    rep_sketches = (
        activity_log.dropna(subset=["account_id", "rep_id"])
        .groupBy("rep_id")
        .agg(F.count("*").alias("contacts"), sketch.alias("sketch"))
    )
    team_sketches = (
        rep_sketches.join(reps.dropna(subset="manager_id"), "rep_id")
        .groupBy("manager_id")
        .agg(
            F.sum("contacts").alias("team_rows"),
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
        )
    )
    top_accounts = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return (
        team_sketches.select(
            "manager_id", "team_rows", top_accounts.alias("account_id", "approx_rows")
        )
        .filter(F.col("approx_rows") >= (min_share - error_margin) * F.col("team_rows"))
        .select("manager_id", "account_id", "team_rows", "approx_rows")
    )
