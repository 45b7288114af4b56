with ${parts/wins_and_quotas},
months as (
    select rep_id, rep_name, manager_name, month_start, sum(booking_value) as booked,
        booked * case when booked >= 100000 then 0.12 when booked >= 50000 then 0.09
            when booked >= 20000 then 0.06 else 0.04 end as earned
    from wins
    group by 1, 2, 3, 4
)
select rep_id, rep_name, manager_name, year(month_start)::int as yr, month(month_start)::int as mn,
    booked as monthly_bookings, round(earned, 2) as commission_earned,
    round(sum(earned) over year_so_far, 2) as ytd_commission,
    round((earned / nullif(sum(earned) over payout, 0) * 100)::decimal(38, 9), 2)::double
        as pct_of_monthly_commission,
    dense_rank() over team as team_commission_rank
from months
window payout as (partition by month_start),
    team as (partition by month_start, manager_name order by earned desc nulls last),
    year_so_far as (partition by rep_id, year(month_start)
        order by month_start, manager_name nulls first, rep_name nulls first)
