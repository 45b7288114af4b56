with active as (
    select account_id, date_trunc('quarter', booking_date)::date as quarter_start,
        coalesce(sum(booking_value), 0) as won
    from revenue_bookings
    where booking_status = 'Closed Won' and account_id is not null and booking_date is not null
    group by all
),
carried as (
    select account_id, (quarter_start + interval 3 month)::date as quarter_start, won as won_before
    from active
),
moved as (
    select *, case when won is null then 'lapsed' when won_before is not null then 'retained'
        when quarter_start = min(quarter_start) over (partition by account_id) then 'new'
        else 'reactivated' end as movement
    from active full join carried using (account_id, quarter_start)
)
select quarter_start, movement, count(*) as accounts, coalesce(sum(won), 0) as value,
    coalesce(sum(won_before), 0) as prev_value
from moved
where quarter_start <= (select max(a.quarter_start) from active a)
group by all
