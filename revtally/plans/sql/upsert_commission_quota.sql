with ${parts/delivered_lines},
candidates as (
    select rep_id, quota_month, monthly_quota, actual_bookings, commission_rate, null as line_id
    from commission_quota
    union all
    select rep_id, quota_month, quota, actual_bookings, commission_rate, line_id from quota_records
)
select * exclude (line_id),
    case when line_id is null then 'kept' when bool_or(line_id is null) over same_key then 'updated'
        else 'inserted' end as origin
from candidates
where rep_id is not null and quota_month is not null
window same_key as (partition by rep_id, quota_month)
qualify 1 = row_number() over (same_key
    order by line_id desc, monthly_quota desc, actual_bookings desc, commission_rate desc)
