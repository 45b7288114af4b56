with accounts as (
    select account_id, sum(booking_value) as won_value
    from revenue_bookings
    where booking_status = 'Closed Won' and account_id is not null and year(booking_date) = 2024
    group by all
    having won_value > 0
)
select *, rank() over downwards as org_rank, sum(won_value) over downwards as cumulative_value,
    won_value / sum(won_value) over () as share,
    sum(won_value) over downwards / sum(won_value) over () as cumulative_share
from accounts
window downwards as (order by won_value desc)
