with ${parts/wins_and_quotas},
hits as (
    select rep_id, month_start, quota, sum(booking_value) as actual
    from wins join quotas using (rep_id, month_start)
    group by all
    having quota > 0 and actual >= quota
),
runs as (
    select *, 12 * year(month_start) + month(month_start)
        - row_number() over (partition by rep_id order by month_start) as run
    from hits
)
select rep_id, min(month_start) as first_month, max(month_start) as last_month,
    count(*)::int as months, sum(actual) as streak_value, sum(quota) as streak_quota
from runs
group by rep_id, run
having count(*) >= 3
