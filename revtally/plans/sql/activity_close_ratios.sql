select nullif(trim(rep_id, ' '), '') as rep_id, nullif(trim(rep_name, ' '), '') as rep_name,
    nullif(trim(manager_name, ' '), '') as manager_name, week_start_date,
    coalesce(calls_made, 0) as calls_made, coalesce(meetings_booked, 0) as meetings_booked,
    coalesce(proposals_sent, 0) as proposals_sent, coalesce(deals_closed, 0) as deals_closed,
    coalesce(booking_value, 0) as booking_value,
    coalesce(a.deals_closed, 0) / nullif(a.calls_made, 0) as call_to_close_ratio
from rep_activity a
