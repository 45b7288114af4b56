select *, abs(revenue_in_sponsorship_export - revenue_in_bookings_system) as discrepancy
from (
    select account_id, min(account_name) as account_name,
        sum(sponsorship_revenue) as revenue_in_sponsorship_export
    from sponsorship_export group by all
)
join (
    select account_id, sum(booked_revenue) as revenue_in_bookings_system
    from booked_accounts group by all
) using (account_id)
where discrepancy > 500
