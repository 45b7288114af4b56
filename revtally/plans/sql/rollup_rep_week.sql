select rep_id, rep_name, manager_name, week_start_date, sum(calls_made)::bigint as total_calls,
    sum(meetings_booked)::bigint as total_meetings, sum(deals_closed)::bigint as total_closed,
    sum(booking_value) as revenue
from (${activity_close_ratios})
group by all
