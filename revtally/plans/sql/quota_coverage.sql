with ${parts/wins_and_quotas},
deals as (
    select * from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, rep_id desc,
        booking_date desc, booking_value desc, booking_status desc, created_date desc)
),
targets as (
    select rep_id, sum(quota) as quota
    from quotas
    where month_start between '2024-10-01' and '2024-12-01' and rep_id is not null and quota is not null
    group by rep_id
),
standing as (
    select *,
        (select coalesce(sum(booking_value), 0) from deals w
            where w.rep_id = t.rep_id and booking_status = 'Closed Won'
                and booking_date between '2024-10-01' and '2024-12-31') as won_value,
        (select coalesce(sum(booking_value), 0) from deals b
            where b.rep_id = t.rep_id and created_date >= '2024-09-03'
                and booking_status not in ('Closed Won', 'Closed Lost')) as live_value
    from targets t
)
select *, greatest(quota - won_value, 0) as remaining,
    round((live_value / nullif(remaining, 0) * 100)::decimal(38, 9), 2)::double as coverage_pct,
    case when remaining = 0 then 'Quota met' when coverage_pct >= 300 then 'Well covered'
        when coverage_pct >= 100 then 'Thinly covered' else 'Not covered' end as coverage
from standing
