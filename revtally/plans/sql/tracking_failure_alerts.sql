with contacts as (
    select distinct activity_id, lower(trim(activity_type, ' ')) as kind,
        date_trunc('week', activity_date)::date as week_start
    from activity_log
    where activity_date is not null and trim(activity_type, ' ') <> ''
),
calendar as (
    select kind, unnest(generate_series(first_week, last_week, interval 7 day))::date as week_start
    from (
        select kind, min(week_start) as first_week, max(max(week_start)) over () as last_week
        from contacts group by kind
    )
),
weeks as (
    select kind as activity_type, week_start, count(activity_id) as activities
    from calendar left join contacts using (kind, week_start)
    group by all
),
compared as (
    select *, if(count(*) over earlier = 4, avg(activities) over earlier, null) as baseline
    from weeks
    window earlier as (partition by activity_type order by week_start
        rows between 4 preceding and 1 preceding)
)
select *, coalesce(10 * activities < 7 * baseline, false) as alert from compared
