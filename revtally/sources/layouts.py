"""Schema definitions for the CSV files delivered by the five source systems."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from revtally.functions.csv_text import (
    BOOLEAN,
    DATE,
    INT,
    MONEY,
    RATE,
    STRING,
    FieldType,
)
from revtally.functions.periods import first_of_month


@dataclass(frozen=True)
class Layout:
    """The schema of one source's files and its mapping to output columns.

    One file is due per `period`, either 'week' or 'month'. Fields not listed in `types` are
    strings. `amount` is the column summed for control totals, and `dated_by` is the date column
    that assigns a record to a period. `unused` fields are validated but dropped from the output.
    """

    name: str
    period: str
    header: str
    types: dict[str, FieldType]
    amount: str
    dated_by: str | None = None
    renames: dict[str, str] = field(default_factory=dict)
    unused: tuple[str, ...] = ("record_status",)
    delimiter: str = ","

    @property
    def fields(self) -> dict[str, FieldType]:
        """All fields and their types, in header order."""
        return {
            name: self.types.get(name, STRING)
            for name in self.header.split(self.delimiter)
        }

    @property
    def kept_fields(self) -> dict[str, FieldType]:
        """The fields included in the output, under their source names."""
        return {
            name: field_type
            for name, field_type in self.fields.items()
            if name not in self.unused
        }

    @property
    def columns(self) -> dict[str, FieldType]:
        """The output columns and their types, after applying `renames`."""
        return {
            self.renames.get(name, name): field_type
            for name, field_type in self.kept_fields.items()
        }

    def period_of(self, day: date) -> date:
        """Return the start date of the period (week or month) that contains `day`."""
        return (
            day - timedelta(day.weekday())
            if self.period == "week"
            else first_of_month(day)
        )

    def period_after(self, period_start: date) -> date:
        """Return the start date of the next period (week or month)."""
        is_weekly = self.period == "week"
        return (
            period_start + timedelta(weeks=1)
            if is_weekly
            else first_of_month(period_start, 1)
        )


REP_ACTIVITY = Layout(
    name="rep_activity",
    period="week",
    header="rep_id,rep_name,manager_name,week_start_date,calls_made,meetings_booked,"
    "proposals_sent,deals_closed,revenue,record_status",
    types={
        "week_start_date": DATE,
        "calls_made": INT,
        "meetings_booked": INT,
        "proposals_sent": INT,
        "deals_closed": INT,
        "revenue": MONEY,
    },
    amount="revenue",
    dated_by="week_start_date",
)
SPONSORSHIP_EXPORT = Layout(
    name="sponsorship_export",
    period="week",
    header="account_id,account_name,sponsorship_level,event_name,sponsorship_revenue,"
    "booth_size_sqft,speaking_session,region,consecutive_years,record_status",
    types={
        "sponsorship_revenue": MONEY,
        "booth_size_sqft": INT,
        "speaking_session": BOOLEAN,
        "consecutive_years": INT,
    },
    amount="sponsorship_revenue",
)
REVENUE_BOOKINGS = Layout(
    name="revenue_bookings",
    period="month",
    header="deal_id,account_id,rep_id,rep_name,manager_name,region,create_date,close_date,"
    "Opp_Amt,booking_status,Opp_Note,record_status",
    types={"create_date": DATE, "close_date": DATE, "Opp_Amt": MONEY},
    amount="amount",
    dated_by="close_date",
    renames={"Opp_Amt": "amount"},
    unused=("Opp_Note", "record_status"),
)
FORECASTING_DATA = Layout(
    name="forecasting_data",
    period="month",
    header="rep_id,rep_name,manager_name,forecast_month,cy_forecast,fb_forecast,actual_bookings,"
    "product_type,region,record_status",
    types={
        "forecast_month": DATE,
        "cy_forecast": MONEY,
        "fb_forecast": MONEY,
        "actual_bookings": MONEY,
    },
    amount="actual_bookings",
    dated_by="forecast_month",
)
COMMISSION_QUOTA = Layout(
    name="commission_quota",
    period="month",
    header="rep_id,rep_name,manager_name,month,quota,actual_bookings,commission_rate,record_status",
    types={
        "month": DATE,
        "quota": MONEY,
        "actual_bookings": MONEY,
        "commission_rate": RATE,
    },
    amount="actual_bookings",
    dated_by="month",
)

LAYOUTS = (
    REP_ACTIVITY,
    SPONSORSHIP_EXPORT,
    REVENUE_BOOKINGS,
    FORECASTING_DATA,
    COMMISSION_QUOTA,
)
