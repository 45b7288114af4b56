select rep_id, rep_name, manager_name, week_start_date,
    sum(calls_made)::bigint as total_calls, sum(meetings_booked)::bigint as total_meetings,
    sum(proposals_sent)::bigint as total_proposals, sum(deals_closed)::bigint as total_closed,
    sum(booking_value) as total_booking_value,
    round((total_meetings / nullif(total_calls, 0) * 100)::decimal(38, 9), 2)::double as call_to_meeting_pct,
    round((total_closed / nullif(total_calls, 0) * 100)::decimal(38, 9), 2)::double as call_to_close_pct,
    round((total_closed / nullif(total_proposals, 0) * 100)::decimal(38, 9), 2)::double as proposal_to_close_pct,
    case when call_to_close_pct >= 15 then 'High Performer' when call_to_close_pct >= 8 then 'On Track'
        else 'Needs Support' end as performance_band
from rep_activity
where week_start_date >= date '2024-12-02' - 28
group by 1, 2, 3, 4
