select rep_id, rep_name, manager_name, total_closed, total_value,
    round((total_closed / nullif(calls, 0) * 100)::decimal(38, 9), 2)::double as close_rate,
    rank() over (team order by total_value desc nulls last) as team_rank,
    rank() over (order by total_value desc nulls last) as org_rank,
    round((total_value / nullif(sum(total_value) over team, 0) * 100)::decimal(38, 9), 2)::double
        as pct_of_team_bookings
from (
    select rep_id, rep_name, manager_name, sum(total_calls) as calls,
        sum(total_closed)::bigint as total_closed, sum(total_booking_value) as total_value
    from (${kpi_weekly_rollup})
    group by all
)
window team as (partition by manager_name)
