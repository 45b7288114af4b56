with recursive successors as (
    select old_account_id as id, new_account_id as successor
    from account_redirects
    where new_account_id is not null
    qualify 1 = row_number() over (
        partition by old_account_id order by retired_on desc, new_account_id desc)
),
walks (origin, place, visited) as (
    select id, successor, [id] from successors
    union all
    select origin, successor, list_append(visited, place)
    from walks join successors on id = place
    where not list_contains(visited, place)
),
arrivals as (select * from walks where place not in (select id from successors))
select id as old_account_id, place as current_account_id, len(visited)::int as hops,
    if(place is null, 'loop', 'resolved') as status
from successors left join arrivals on origin = id
