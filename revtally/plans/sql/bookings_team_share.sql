with ${parts/wins_and_quotas},
members as (
    select manager_name, rep_id, rep_name, sum(booking_value) as total_bookings,
        sum(total_bookings) over team as team_total, sum(total_bookings) over () as org_total,
        rank() over (team order by total_bookings desc nulls last) as team_rank
    from wins
    where year(booking_date) = 2024
    group by 1, 2, 3
    window team as (partition by manager_name)
)
select * exclude (org_total, team_rank),
    round((total_bookings / nullif(team_total, 0) * 100)::decimal(38, 9), 2)::double as pct_of_team,
    round((total_bookings / nullif(org_total, 0) * 100)::decimal(38, 9), 2)::double as pct_of_org,
    team_rank
from members
