with recursive people as (
    select p.rep_id, boss.rep_id as boss_id,
        (select coalesce(sum(booking_value), 0) from revenue_bookings b
            where b.rep_id = p.rep_id and booking_status = 'Closed Won' and year(booking_date) = 2024)
            as own_value
    from reps p left join reps boss on boss.rep_id = p.manager_id
),
above (member, leader, value) as (
    select rep_id, rep_id, own_value from people
    union
    select member, boss_id, value from above join people on rep_id = leader where boss_id is not null
),
upwards as (
    select member as rep_id, max(leader) filter (boss_id is null) as top_id, count(*) - 1 as steps
    from above join people on people.rep_id = leader
    group by member
),
downwards as (
    select leader as rep_id, count(*) as org_size, sum(value) as org_value from above group by leader
)
select rep_id, if(top_id is null, null, steps)::int as depth, top_id, org_size, own_value, org_value
from people join upwards using (rep_id) join downwards using (rep_id)
