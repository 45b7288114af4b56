with ${parts/delivered_lines},
months as (
    select rep_id, date_trunc('month', close_date)::date as booking_month,
        min(rep_name) as rep_name, min(manager_name) as manager_name, sum(amount) as amount,
        count(*) as deals, avg(close_date - create_date) as avg_deal_age_days
    from deal_records
    where booking_status = 'Closed Won' and close_date is not null
    group by all
)
select *,
    amount - lag(amount) over (partition by rep_id order by booking_month) as mom_revenue_change,
    sum(amount) over (partition by rep_id, year(booking_month) order by booking_month)
        as running_ytd_bookings
from months
