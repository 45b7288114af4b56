-- Common table expressions: the won deals, and one quota per rep and calendar month.
wins as (
    select *, date_trunc('month', booking_date)::date as month_start
    from revenue_bookings
    where booking_status = 'Closed Won'
),
quotas as (
    select rep_id, date_trunc('month', quota_month)::date as month_start,
        max(monthly_quota) as quota
    from commission_quota
    group by all
)
