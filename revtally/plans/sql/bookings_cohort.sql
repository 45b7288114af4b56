with deals as (
    select created_date, booking_status = 'Closed Won' as won,
        if(won, booking_date - created_date, null) as days
    from revenue_bookings
)
select year(created_date)::int as cohort_yr, month(created_date)::int as cohort_mn,
    count(*) as deals_created, count(*) filter (days <= 30) as closed_30d,
    count(*) filter (days <= 60) as closed_60d, count(*) filter (days <= 90) as closed_90d,
    count(*) filter (won) as total_closed,
    round(avg(days)::decimal(38, 9), 1)::double as avg_days_to_close,
    round((total_closed / deals_created * 100)::decimal(38, 9), 2)::double as win_rate_pct
from deals
group by 1, 2
