with deals as (
    select manager_name, coalesce(booking_value, 0) as value,
        booking_status = 'Closed Won'
            and booking_date between date '2024-10-01' and date '2024-12-31' as won,
        booking_status not in ('Closed Won', 'Closed Lost')
            and created_date >= date '2024-09-03' as live,
        avg(case booking_status when 'Closed Won' then 1 when 'Closed Lost' then 0 end)
            over (partition by product_type) as win_rate
    from revenue_bookings
)
select manager_name, sum(if(won, value, 0)) as won_value, count(*) filter (live) as live_deals,
    sum(if(live, value, 0)) as live_value,
    coalesce(sum(value * win_rate) filter (live), 0) as weighted_value,
    won_value + weighted_value as outlook
from deals
where won or live
group by manager_name
