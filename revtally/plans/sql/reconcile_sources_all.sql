with sponsored as (
    select account_id, min(account_name) as name, sum(sponsorship_revenue) as total
    from sponsorship_export
    group by all
),
billed as (
    select account_id, min(account_name) as name, sum(booked_revenue) as total
    from booked_accounts
    group by all
)
select account_id, coalesce(sponsored.name, billed.name) as account_name,
    sponsored.total as revenue_in_sponsorship, billed.total as revenue_in_bookings,
    abs(ifnull(sponsored.total, 0) - ifnull(billed.total, 0)) as discrepancy_amount,
    round((discrepancy_amount / nullif(ifnull(billed.total, sponsored.total), 0) * 100)::decimal(38, 9), 2)::double
        as discrepancy_pct,
    case when sponsored.account_id is null then 'Missing in sponsorship export'
        when billed.account_id is null then 'Missing in bookings system'
        when sponsored.total is null or billed.total is null then 'Revenue missing'
        when discrepancy_amount > 10000 then 'Large variance - investigate'
        when discrepancy_amount > 500 then 'Minor variance - review'
        else 'Reconciled' end as reconciliation_status
from sponsored full join billed using (account_id)
