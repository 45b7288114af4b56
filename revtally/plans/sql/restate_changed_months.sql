with extracted as (
    select * from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, rep_id desc,
        booking_date desc, booking_value desc, booking_status desc)
),
last_changes as (
    select * from deal_updates
    qualify 1 = row_number() over (partition by deal_id order by changed_at desc, update_id desc)
),
applied as (
    select * from last_changes c
    where not exists (from extracted e where e.deal_id = c.deal_id and updated_at >= changed_at)
),
states as (
    select false as is_new, * from extracted
    union all by name
    select true as is_new, * from extracted where deal_id not in (select deal_id from applied)
    union all by name
    select true as is_new, * from applied where not is_delete
)
select rep_id, date_trunc('month', booking_date)::date as booking_month,
    count(*) filter (not is_new) as old_deals, count(*) filter (is_new) as new_deals,
    coalesce(sum(booking_value) filter (not is_new), 0) as old_value,
    coalesce(sum(booking_value) filter (is_new), 0) as new_value,
    new_value - old_value as value_change
from states
where booking_status = 'Closed Won' and booking_date is not null
group by 1, 2
having old_deals <> new_deals or old_value <> new_value
