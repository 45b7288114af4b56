with ${parts/delivered_lines},
disputed as (
    select account_id
    from (select account_id, sum(sponsorship_revenue) as sponsored from sponsorship_records group by all)
    join (
        select account_id, sum(amount) as won from deal_records
        where booking_status = 'Closed Won' group by all
    ) using (account_id)
    where abs(sponsored - won) > 500
),
findings as (
    select source_name, period_start, data_lines, complete, on_time,
        (select count(*) from lines l where l.file_id = c.file_id and is_valid and is_out_of_range)
            as out_of_range,
        (select count(distinct account_id) from sponsorship_records s join disputed using (account_id)
            where s.file_id = c.file_id) as variances
    from checked_deliveries c
)
select *, case when not (complete and on_time) then 'hold'
    when out_of_range + variances > 0 then 'flag' else 'pass' end as verdict
from findings
