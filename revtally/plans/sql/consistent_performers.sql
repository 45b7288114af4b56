with ${parts/wins_and_quotas},
months as (
    select rep_id, month_start, quota, sum(booking_value) as actual
    from wins join quotas using (rep_id, month_start)
    where year(month_start) = 2024
    group by all
)
select rep_id, rep_name, manager_name, count(*) as months_with_data, count(*) as months_on_target,
    round((100 * avg(actual / nullif(quota, 0)))::decimal(38, 9), 1)::double as avg_attainment_pct,
    'Consistent performer - hit target every month' as recognition_flag
from months join reps using (rep_id)
group by 1, 2, 3
having count(*) >= 3 and bool_and(coalesce(actual >= quota, false))
