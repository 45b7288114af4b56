with runs as (
    select unnest(generate_series(date '2023-01-30', date '2024-12-02', interval 7 day))::date as run_date
),
totals as (
    select run_date, rep_id, coalesce(sum(deals_closed), 0)::bigint as total_closed,
        coalesce(sum(booking_value), 0) as total_value
    from runs join rep_activity on week_start_date between run_date - 28 and run_date - 1
    where rep_id is not null
    group by all
),
ranked as (
    select *, rank() over (partition by run_date order by total_value desc) as org_rank from totals
)
select run.*, earlier.org_rank - run.org_rank as rank_gain
from ranked run
left join ranked earlier on earlier.rep_id = run.rep_id and earlier.run_date = run.run_date - 7
