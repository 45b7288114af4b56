with ${parts/wins_and_quotas},
last_changes as (
    select *, date_trunc('month', booking_date)::date as month_start from deal_updates
    qualify 1 = row_number() over (partition by deal_id order by changed_at desc, update_id desc)
)
select rep_id, month_start, count(*) as won_deals, coalesce(sum(booking_value), 0) as won_value, quota,
    round((won_value / nullif(quota, 0) * 100)::decimal(38, 9), 2)::double as attainment_pct,
    case when attainment_pct >= 100 then 'On Target' when attainment_pct >= 80 then 'At Risk'
        else 'Below Target' end as attainment_band
from last_changes left join quotas using (rep_id, month_start)
where not is_delete and booking_status = 'Closed Won' and rep_id is not null and month_start is not null
group by rep_id, month_start, quota
