"""Predicates and labels shared across reports to keep batch and streaming results consistent."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from revtally import policy
from revtally.functions.arithmetic import to_column


def is_won() -> Column:
    """Return true for a won deal, or null if its status is null."""
    return F.col("booking_status") == policy.CLOSED_WON


def is_lost() -> Column:
    """Return true for a lost deal, or null if its status is null."""
    return F.col("booking_status") == policy.CLOSED_LOST


def is_closed() -> Column:
    """Return true for a won or lost deal. A deal with a null status is neither closed nor open."""
    return F.col("booking_status").isin(policy.CLOSED_WON, policy.CLOSED_LOST)


def is_active_deal(as_of: date) -> Column:
    """Return true for an open deal that is at most `ACTIVE_DEAL_MAX_AGE_DAYS` days old."""
    cutoff_date = as_of - timedelta(days=policy.ACTIVE_DEAL_MAX_AGE_DAYS)
    return ~is_closed() & (F.col("created_date") >= F.lit(cutoff_date))


def count_contacts(activity_type: str) -> Column:
    """Count the logged contacts of the given activity type."""
    return F.count_if(F.col("activity_type") == activity_type)


def has_dropped(
    current: Column | str,
    previous: Column | str,
    fraction: Decimal = policy.ACTIVITY_DROP_FRACTION,
) -> Column:
    """Return true if `current` is below `fraction` of `previous`, using exact decimal arithmetic."""
    return to_column(current) < to_column(previous) * F.lit(fraction)


def activity_flag(
    calls: str, prev_calls: str, fraction: Decimal = policy.ACTIVITY_DROP_FRACTION
) -> Column:
    """Label a week's call count as a drop or as normal. A week with no baseline is normal."""
    dropped = has_dropped(calls, prev_calls, fraction)
    return F.when(dropped, policy.ACTIVITY_DROP).otherwise(policy.ACTIVITY_NORMAL)
