with ${parts/wins_and_quotas},
months as (
    select rep_id, rep_name, manager_name, region, year(month_start)::int as yr,
        month(month_start)::int as mn, sum(booking_value) as monthly_value, count(*) as deal_count,
        round(((sum(booking_value) * 1000)::hugeint // count(booking_value))::decimal(30, 0) * 0.001, 2)
            as avg_deal_size,
        any_value(quota) as quota
    from wins left join quotas using (rep_id, month_start)
    group by all
),
numbered as (
    select *, row_number() over (order by yr nulls first, mn, region nulls first,
        manager_name nulls first, rep_name nulls first) as turn
    from months
),
paired as (
    select *, lag(monthly_value) over (partition by rep_id order by turn) as prev,
        sum(monthly_value) over (partition by rep_id, yr order by turn) as ytd_bookings
    from numbered
)
select * exclude (quota, turn, prev),
    round((monthly_value / nullif(quota, 0) * 100)::decimal(38, 9), 2)::double as quota_attainment_pct,
    round(((monthly_value - prev) / nullif(prev, 0) * 100)::decimal(38, 9), 2)::double as mom_growth_pct,
    case when quota_attainment_pct >= 100 then 'On Target' when quota_attainment_pct >= 80 then 'At Risk'
        else 'Below Target' end as attainment_band
from paired
