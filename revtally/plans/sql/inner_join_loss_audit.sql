with facts (table_name, account_id, value) as (
    select 'sponsorship_export', account_id, sponsorship_revenue from sponsorship_export
    union all
    select 'revenue_bookings', account_id, booking_value from revenue_bookings
    union all
    select 'activity_log', account_id, 0 from activity_log
),
fates as (
    select *, count(*) over (partition by table_name) as table_size,
        case when account_id is null then 'null_id'
            when account_id in (select b.account_id from booked_accounts b) then 'matched'
            when account_id in (select old_account_id from account_redirects) then 'deprecated_id'
            else 'unknown_id' end as fate
    from facts
)
select table_name, fate, count(*) as row_count, count(distinct account_id) as accounts,
    coalesce(sum(value), 0) as amount,
    round((count(*) / any_value(table_size) * 100)::decimal(38, 9), 2)::double as pct_of_rows
from fates
group by all
