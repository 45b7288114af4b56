with month_ends as (
    select last_day(date '2023-01-01' + to_months(n::int)) as month_end from range(23) months (n)
)
select month_end, region, count(*) as open_deals, coalesce(sum(booking_value), 0) as open_value,
    count(*) filter (month_end - created_date > 30) as over_30d,
    count(*) filter (month_end - created_date > 60) as over_60d,
    count(*) filter (month_end - created_date > 90) as over_90d
from month_ends join revenue_bookings on created_date <= month_end
where booking_status not in ('Closed Won', 'Closed Lost')
    or booking_status is not null and month_end < booking_date
group by all
