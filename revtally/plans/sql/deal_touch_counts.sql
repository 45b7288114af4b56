with closed as (
    select row_number() over () as row_id, deal_id, account_id, booking_status, created_date,
        booking_date
    from revenue_bookings
    where booking_status in ('Closed Won', 'Closed Lost')
),
contacts as (select distinct activity_id, account_id, activity_date, activity_type from activity_log)
select deal_id, d.account_id, booking_status, created_date, booking_date,
    count(activity_id) as touches, count(*) filter (activity_type = 'meeting') as meetings,
    count(*) filter (activity_type = 'proposal_sent') as proposals,
    max(activity_date) as last_touch_date
from closed d
left join contacts c
    on c.account_id = d.account_id and activity_date between created_date and booking_date
group by row_id, 1, 2, 3, 4, 5
