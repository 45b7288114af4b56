with subtotals as (
    select date_trunc('quarter', booking_date)::date as quarter_start,
        [region, manager_name, rep_id][:depth] as path,
        coalesce(sum(booking_value), 0) as won_value, count(*) as deals,
        count(distinct account_id) as accounts
    from (select *, unnest([0, 1, 2, 3]) as depth from revenue_bookings)
    where booking_status = 'Closed Won' and booking_date is not null
    group by all
)
select s.quarter_start, ['org', 'region', 'manager', 'rep'][len(s.path) + 1] as level,
    s.path[1] as region, s.path[2] as manager_name, s.path[3] as rep_id, s.won_value, s.deals,
    s.accounts,
    round((s.won_value / nullif(parent.won_value, 0) * 100)::decimal(38, 9), 2)::double as pct_of_parent
from subtotals s
left join subtotals parent on parent.quarter_start = s.quarter_start
    and len(parent.path) = len(s.path) - 1 and parent.path is not distinct from s.path[:-2]
