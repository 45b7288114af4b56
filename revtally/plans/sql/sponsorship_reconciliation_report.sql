with ${parts/delivered_lines},
sponsors as (
    select account_id, min(account_name) as account_name,
        sum(sponsorship_revenue) as sponsorship_revenue
    from sponsorship_records
    group by all
),
won as (
    select account_id, sum(amount) as booked_revenue
    from deal_records
    where booking_status = 'Closed Won'
    group by all
)
select *, abs(sponsorship_revenue - booked_revenue) as discrepancy,
    case when booked_revenue is null then 'unmatched' when discrepancy > 500 then 'variance'
        else 'ok' end as flag
from sponsors left join won using (account_id)
