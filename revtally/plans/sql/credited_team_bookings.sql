with ${parts/wins_and_quotas},
history as (${rep_team_history})
select h.manager_name, month_start, count(*) as won_deals,
    coalesce(sum(booking_value), 0) as won_value
from wins w
left join history h on h.rep_id = w.rep_id and booking_date >= valid_from
    and (booking_date < valid_to or is_current)
where booking_date is not null
group by 1, 2
