with weeks as (
    select rep_id, rep_name, week_start_date, sum(calls_made)::bigint as calls,
        sum(deals_closed)::bigint as closed, sum(booking_value) as value
    from rep_activity
    group by all
),
paired as (
    select *, lag(weeks) over (partition by rep_id
        order by week_start_date nulls first, rep_name nulls first) as prev
    from weeks
)
select * exclude (prev), prev.calls as prev_calls, prev.closed as prev_closed,
    prev.value as prev_value, calls - prev.calls as calls_wow_delta,
    closed - prev.closed as closed_wow_delta,
    round(((value - prev.value) / nullif(prev.value, 0) * 100)::decimal(38, 9), 2)::double
        as value_wow_growth_pct,
    if(10 * calls < 7 * prev.calls, 'Activity Drop - Review', 'Normal') as activity_flag
from paired
