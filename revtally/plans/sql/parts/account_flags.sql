with ${parts/delivered_lines},
sponsors as (select account_id, sum(sponsorship_revenue) as sponsorship_revenue from sponsorship_records group by 1),
won as (select account_id, sum(amount) as booked_revenue from deal_records where booking_status = 'Closed Won' group by 1)
select *, abs(sponsorship_revenue - booked_revenue) as discrepancy,
    case when discrepancy is null then 'unmatched' when discrepancy > 500 then 'variance' else 'ok' end as flag
from sponsors full join won using (account_id)
where account_id is not null
