with extracted as (
    select * from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, booking_date desc,
        booking_value desc, booking_status desc, created_date desc)
),
versions as (
    select deal_id, 0 as precedence, created_date as since, 'Open' as status, booking_value from extracted
    union all by name
    select deal_id, 1 as precedence, coalesce(booking_date, created_date) as since,
        booking_status as status, booking_value
    from extracted
    union all by name
    select deal_id, 2 as precedence, changed_at::date as since, changed_at, update_id,
        if(is_delete, null, booking_status) as status, booking_value
    from deal_updates u
    where not exists (from extracted e where e.deal_id = u.deal_id and updated_at >= changed_at)
),
weeks as (select (date '2022-12-26' + 7 * n::int) as week_start from range(101) numbers (n)),
states as (
    select week_start, deal_id, status, coalesce(booking_value, 0) as value,
        coalesce(status not in ('Closed Won', 'Closed Lost'), false) as is_open
    from weeks join versions on since < week_start + 7
    qualify 1 = row_number() over (partition by week_start, deal_id
        order by precedence desc, changed_at desc, update_id desc)
),
steps as (
    select n.*, coalesce(b.is_open, false) as was_open, b.value as old_value
    from states n left join states b on b.deal_id = n.deal_id and b.week_start = n.week_start - 7
)
select week_start,
    coalesce(sum(old_value) filter (was_open), 0) as opening_value,
    coalesce(sum(value) filter (is_open and not was_open), 0) as entered_value,
    coalesce(sum(value - old_value) filter (is_open and was_open), 0) as repriced_value,
    coalesce(sum(old_value) filter (was_open and status = 'Closed Won'), 0) as won_value,
    coalesce(sum(old_value) filter (was_open and status = 'Closed Lost'), 0) as lost_value,
    coalesce(sum(old_value) filter (was_open and status is null), 0) as removed_value,
    coalesce(sum(value) filter (is_open), 0) as closing_value
from weeks left join steps using (week_start)
where week_start >= '2023-01-02'
group by week_start
