with ${parts/delivered_lines},
weeks as (
    select rep_id, rep_name, manager_name, week_start_date, sum(calls_made)::bigint as calls,
        sum(meetings_booked)::bigint as meetings, sum(deals_closed)::bigint as closed,
        sum(revenue) as revenue
    from activity_records
    group by all
),
paired as (
    select *, lag(weeks) over (partition by rep_id
        order by week_start_date nulls first, manager_name nulls first, rep_name nulls first) as prev
    from weeks
)
select * exclude (prev), calls - prev.calls as calls_wow_delta,
    closed - prev.closed as closed_wow_delta,
    round(((revenue - prev.revenue) / nullif(prev.revenue, 0) * 100)::decimal(38, 9), 2)::double
        as revenue_wow_growth_pct,
    if(10 * calls < 7 * prev.calls, 'Activity Drop - Review', 'Normal') as activity_flag
from paired
