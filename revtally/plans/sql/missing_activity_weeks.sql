with reported as (
    select distinct rep_id, date_trunc('week', week_start_date)::date as monday
    from rep_activity
    where rep_id is not null and week_start_date is not null
),
gaps as (
    select rep_id, monday + 7 as first_week,
        lead(monday) over (partition by rep_id order by monday) - 7 as last_week
    from reported
    qualify first_week <= last_week
)
select g.rep_id, first_week, last_week, ((last_week - first_week) // 7 + 1)::int as weeks_missing,
    count(distinct activity_id) as logged_activities
from gaps g
left join activity_log a on a.rep_id = g.rep_id and activity_date between first_week and last_week + 6
group by all
