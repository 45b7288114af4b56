with weeks as (
    select rep_id, week_start_date, sum(calls_made)::bigint as calls
    from rep_activity
    where rep_id is not null and week_start_date is not null and calls_made is not null
    group by all
)
select *, lag(week_start_date) over history as prev_week, lag(calls) over history as prev_calls
from weeks
window history as (partition by rep_id order by week_start_date)
qualify 10 * calls < 7 * prev_calls
