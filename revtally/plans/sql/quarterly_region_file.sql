with ${parts/delivered_lines}
select region, year(close_date)::int as yr, quarter(close_date)::int as qtr, sum(amount) as revenue,
    count(*) as deals, max(amount) as max_deal_size
from deal_records
where booking_status = 'Closed Won' and close_date is not null
group by all
