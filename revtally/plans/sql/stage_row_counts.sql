with joined as (
    select booking_value between 0 and 1000000 as plausible, booking_status = 'Closed Won' as won
    from revenue_bookings b
    left join commission_quota q on q.rep_id = b.rep_id and last_day(quota_month) = last_day(booking_date)
),
flow as (
    select [(select count(*) from revenue_bookings), count(*), count(*) filter (plausible),
        count(*) filter (plausible and won)] as sizes
    from joined
),
stages as (
    select unnest(['raw_extract', 'after_join', 'after_validation', 'final_output']) as stage,
        unnest([1, 2, 3, 4]) as stage_order, unnest(sizes) as row_count,
        unnest(list_prepend(null, sizes[:3])) as prev_count
    from flow
)
select *, row_count - prev_count as rows_delta,
    round((rows_delta / nullif(prev_count, 0) * 100)::decimal(38, 9), 2)::double as delta_pct,
    case when stage_order = 1 then 'Source stage' when prev_count = 0 then 'OK'
        when abs(rows_delta) > 0.05 * prev_count then 'ALERT: >5% row change - investigate'
        when abs(rows_delta) > 0.01 * prev_count then 'WARNING: >1% row change - review'
        else 'OK' end as validation_status
from stages
