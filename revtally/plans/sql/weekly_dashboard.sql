with ${parts/wins_and_quotas},
weeks as (
    select rep_id, rep_name, manager_name, week_start_date,
        date_trunc('month', week_start_date)::date as month_start,
        sum(calls_made)::bigint as total_calls, sum(meetings_booked)::bigint as total_meetings,
        sum(proposals_sent)::bigint as total_proposals, sum(deals_closed)::bigint as total_closed,
        sum(booking_value) as revenue
    from rep_activity
    group by all
)
select rep_id, rep_name, manager_name, total_calls, total_meetings, total_proposals, total_closed,
    round((total_closed / nullif(total_calls, 0) * 100)::decimal(38, 9), 2)::double as call_to_close_pct,
    revenue, quota,
    round((revenue / nullif(quota, 0) * 100)::decimal(38, 9), 1)::double as attainment_pct,
    week_start_date
from weeks left join quotas using (rep_id, month_start)
