select rep_id, week_start_date, calls_made, meetings_booked, proposals_sent, deals_closed,
    booking_value,
    flatten([
        if(calls_made not between 0 and 500, ['calls_made'], []),
        if(meetings_booked not between 0 and 500, ['meetings_booked'], []),
        if(proposals_sent not between 0 and 500, ['proposals_sent'], []),
        if(deals_closed not between 0 and 500, ['deals_closed'], []),
        if(booking_value not between 0 and 1000000, ['booking_value'], [])
    ]) as failed_checks,
    (5 - list_count([calls_made, meetings_booked, proposals_sent, deals_closed, booking_value]))::int
        as null_fields,
    len(failed_checks) > 0 as flagged
from rep_activity
