with extracted as (
    select deal_id, account_id, rep_id, booking_date, booking_value, booking_status, stage, updated_at
    from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, account_id desc,
        rep_id desc, booking_date desc, booking_value desc, booking_status desc, stage desc)
),
last_changes as (
    select * from deal_updates
    qualify 1 = row_number() over (partition by deal_id order by changed_at desc, update_id desc)
),
applied as (
    select c.*, if(e.deal_id is null, 'inserted', 'updated') as origin
    from last_changes c left join extracted e on e.deal_id = c.deal_id
    where updated_at is null or updated_at < changed_at
)
select *, 'kept' as origin from extracted where deal_id not in (select deal_id from applied)
union all
select deal_id, account_id, rep_id, booking_date, booking_value, booking_status, stage, changed_at,
    origin
from applied
where not is_delete
