with ${parts/wins_and_quotas},
months as (
    select rep_id, month_start, coalesce(sum(booking_value), 0) as won_value
    from wins
    where rep_id is not null and month_start is not null
    group by all
),
rates as (
    select rep_id, date_trunc('month', quota_month)::date as month_start,
        max(commission_rate) filter (commission_rate between 0 and 1) as commission_rate
    from commission_quota
    group by all
),
compared as (
    select *,
        round(won_value * case when won_value >= 100000 then 0.12 when won_value >= 50000 then 0.09
            when won_value >= 20000 then 0.06 else 0.04 end, 2) as tiered,
        round(won_value * commission_rate, 2) as flat, tiered - flat as gap
    from months left join rates using (rep_id, month_start)
)
select *,
    sum(coalesce(gap, 0)) over (partition by rep_id, year(month_start) order by month_start) as ytd_gap
from compared
