"""Business rules: statuses, thresholds and the labels that report consumers rely on."""

from datetime import date, time
from decimal import Decimal
from operator import ge, gt, le

from revtally.functions.bands import ThresholdBands

# Used when a job is given no report date. No result depends on the clock, so runs are reproducible.
DEFAULT_REPORT_DATE = date(2024, 12, 2)

# Scheduled run time of the recurring reports (UTC), which is also the deadline for their files.
REPORT_TIME = time(6)

# A file with fewer lines than this fraction of the previous period's file is considered truncated.
MIN_SHARE_OF_PREVIOUS_FILE = 0.5

# Statuses of closed deals; any other status is open.
CLOSED_WON = "Closed Won"
CLOSED_LOST = "Closed Lost"

# Deal stages, in funnel order.
STAGES = ("Prospecting", "Qualified", "Proposal", "Negotiation", "Contract", "Signed")

# An open deal counts towards the quarter for this many days after it was created.
ACTIVE_DEAL_MAX_AGE_DAYS = 90

# Values of record_status that exclude a delivered record from all reports.
INVALID_RECORD_STATUSES = ("Test", "Deleted")

# Percent of calls that end in a closed deal.
PERFORMANCE_BANDS = ThresholdBands(
    ge, {15: "High Performer", 8: "On Track"}, "Needs Support"
)

# Percent of quota booked.
ATTAINMENT_BANDS = ThresholdBands(ge, {100: "On Target", 80: "At Risk"}, "Below Target")

# Value of active deals as a percentage of the remaining quota.
COVERAGE_BANDS = ThresholdBands(
    ge, {300: "Well covered", 100: "Thinly covered"}, "Not covered"
)
QUOTA_MET = "Quota met"

# Percent of quota booked, with the labels used in the commission register.
COMMISSION_STATUS_BANDS = ThresholdBands(
    ge, {106: "Overachieved", 95: "On Track"}, "Below Quota"
)

# Commission rate by monthly bookings. The rate applies to the whole amount.
COMMISSION_TIERS = ThresholdBands(
    ge,
    {100_000: Decimal("0.12"), 50_000: Decimal("0.09"), 20_000: Decimal("0.06")},
    Decimal("0.04"),
)

# Absolute forecast error as a percentage of the forecast.
FORECAST_ACCURACY_BANDS = ThresholdBands(
    le,
    {5: "Accurate (<5% variance)", 15: "Acceptable (5-15% variance)"},
    "Inaccurate (>15% variance) - review forecast methodology",
)

# Absolute difference between two systems' revenue, and the statuses used when data is missing.
VARIANCE_TOLERANCE = 500
VARIANCE_BANDS = ThresholdBands(
    gt,
    {
        10_000: "Large variance - investigate",
        VARIANCE_TOLERANCE: "Minor variance - review",
    },
    "Reconciled",
)
MISSING_IN_SPONSORSHIP = "Missing in sponsorship export"
MISSING_IN_BOOKINGS = "Missing in bookings system"
REVENUE_MISSING = "Revenue missing"

# Absolute percentage change in row count between consecutive stages.
ROW_CHANGE_ALERT = "ALERT: >5% row change - investigate"
ROW_CHANGE_BANDS = ThresholdBands(
    gt, {5: ROW_CHANGE_ALERT, 1: "WARNING: >1% row change - review"}, "OK"
)
SOURCE_STAGE = "Source stage"

# Days since the last contact with an account.
STALENESS_BANDS = ThresholdBands(
    gt,
    {60: "Stale >60 days - likely lost", 30: "Stale 30-60 days - needs follow-up"},
    "Active",
)
NO_ACTIVITY = "No activity recorded - at risk"

# Activity is flagged as a drop when it falls below this fraction of its previous value.
ACTIVITY_DROP_FRACTION = Decimal("0.7")
ACTIVITY_DROP = "Activity Drop - Review"
ACTIVITY_NORMAL = "Normal"

# Row labels for the watch and recognition lists.
ACTIVITY_DECLINING = "Activity declining {weeks}+ consecutive weeks"
NO_WINS_THIS_QUARTER = (
    "Closed last quarter but not this quarter - performance review needed"
)
CONSISTENT_PERFORMER = "Consistent performer - hit target every month"

# Expected value ranges, with inclusive bounds.
COUNTER_RANGE = (0, 500)
BOOKING_VALUE_RANGE = (0, 1_000_000)
COMMISSION_RATE_RANGE = (0, 1)
ACTIVITY_RANGES = {
    "calls_made": COUNTER_RANGE,
    "meetings_booked": COUNTER_RANGE,
    "proposals_sent": COUNTER_RANGE,
    "deals_closed": COUNTER_RANGE,
    "booking_value": BOOKING_VALUE_RANGE,
}
RAW_ACTIVITY_RANGES = {
    "calls_made": COUNTER_RANGE,
    "meetings_booked": COUNTER_RANGE,
    "proposals_sent": COUNTER_RANGE,
    "deals_closed": COUNTER_RANGE,
    "revenue": BOOKING_VALUE_RANGE,
    "sponsorship_revenue": BOOKING_VALUE_RANGE,
    "Opp_Amt": BOOKING_VALUE_RANGE,
    "cy_forecast": BOOKING_VALUE_RANGE,
    "fb_forecast": BOOKING_VALUE_RANGE,
    "actual_bookings": BOOKING_VALUE_RANGE,
    "quota": BOOKING_VALUE_RANGE,
    "commission_rate": COMMISSION_RATE_RANGE,
    "booth_size_sqft": (0, None),
    "consecutive_years": (0, None),
}
