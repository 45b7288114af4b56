with entries as (
    select account_id as id, coalesce(sponsorship_revenue, 0) as sponsored from sponsorship_export
    union all by name
    select account_id as id, coalesce(booked_revenue, 0) as billed from booked_accounts
)
select coalesce(current_account_id, id) as account_id, count(distinct id) as source_ids,
    sum(sponsored) as revenue_in_sponsorship, sum(billed) as revenue_in_bookings,
    case when sum(sponsored) is null then 'Missing in sponsorship export'
        when sum(billed) is null then 'Missing in bookings system'
        when abs(sum(sponsored) - sum(billed)) > 10000 then 'Large variance - investigate'
        when abs(sum(sponsored) - sum(billed)) > 500 then 'Minor variance - review'
        else 'Reconciled' end as reconciliation_status
from entries left join (${resolve_deprecated_accounts}) on old_account_id = id
where id is not null
group by 1
