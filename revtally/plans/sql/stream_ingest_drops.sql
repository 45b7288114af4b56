with ${parts/delivered_lines},
amounts as (
    select line_id, try_cast(cell as decimal(18, 2)) as amount
    from cells
    where field in ('revenue', 'sponsorship_revenue', 'Opp_Amt', 'actual_bookings')
)
select d.source_name, d.period_start, file_id,
    count(*) filter (is_valid) as valid_records,
    count(*) filter (reason = 'test_or_deleted') as test_or_deleted,
    count(*) filter (reason = 'malformed') as malformed_lines,
    coalesce(sum(amount) filter (is_valid), 0) as amount_total
from deliveries d left join lines using (file_id) left join amounts using (line_id)
group by all
