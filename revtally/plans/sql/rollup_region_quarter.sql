select region, year(booking_date)::int as yr, quarter(booking_date)::int as qtr,
    sum(booking_value) as revenue, count(*) as deals, max(booking_value) as max_deal_size
from revenue_bookings
where booking_status = 'Closed Won'
group by all
