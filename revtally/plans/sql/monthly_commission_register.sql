with ${parts/delivered_lines},
paid as (
    select rep_id, last_day(quota_month) as month, rep_name, manager_name, quota, actual_bookings,
        commission_rate,
        round((actual_bookings / nullif(quota, 0) * 100)::decimal(38, 9), 1)::double as attainment_pct,
        round(actual_bookings::decimal(28, 2) * commission_rate, 2) as commission_earned
    from quota_records
    where rep_id is not null and quota_month is not null
    qualify line_id = max(line_id) over (partition by rep_id, last_day(quota_month))
)
select *,
    sum(commission_earned) over (partition by rep_id, year(month) order by month) as ytd_commission,
    case when attainment_pct >= 106 then 'Overachieved' when attainment_pct >= 95 then 'On Track'
        else 'Below Quota' end as status
from paid
