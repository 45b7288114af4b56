select rep_id, rep_name, manager_name, quota_month as month, monthly_quota as quota, actual_bookings,
    commission_rate,
    round((actual_bookings / nullif(quota, 0) * 100)::decimal(38, 9), 1)::double as attainment_pct,
    round(actual_bookings::decimal(28, 2) * commission_rate, 2) as commission_earned,
    case when attainment_pct >= 106 then 'Overachieved' when attainment_pct >= 95 then 'On Track'
        else 'Below Quota' end as status
from commission_quota
