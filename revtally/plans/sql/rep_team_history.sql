with named as (
    select rep_id, week_start_date as day, trim(manager_name, ' ') as manager, count(*) as votes
    from rep_activity
    where rep_id is not null and day is not null and manager <> ''
    group by 1, 2, 3
    qualify 1 = row_number() over (partition by rep_id, day order by votes desc, manager)
),
numbered as (
    select *, row_number() over (partition by rep_id order by day)
        - row_number() over (partition by rep_id, manager order by day) as spell
    from named
),
spells as (
    select rep_id, manager, min(day) as valid_from, count(*) as weeks_reported
    from numbered
    group by rep_id, manager, spell
)
select rep_id, valid_from,
    lead(valid_from) over (partition by rep_id order by valid_from) as valid_to,
    manager as manager_name, valid_to is null as is_current, weeks_reported
from spells
