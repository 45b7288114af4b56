with deals as (
    select * from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, rep_id desc,
        booking_date desc, booking_value desc, booking_status desc, account_id desc, stage desc,
        created_date desc)
)
select account_id, deal_id, booking_value, stage, created_date, last_activity_date,
    days_since_activity, meetings_held, proposals_sent,
    case when days_since_activity > 60 then 'Stale >60 days - likely lost'
        when days_since_activity > 30 then 'Stale 30-60 days - needs follow-up'
        when days_since_activity <= 30 then 'Active'
        else 'No activity recorded - at risk' end as deal_health
from deals left join (${parts/account_contacts}) using (account_id)
where coalesce(booking_status, '') not in ('Closed Won', 'Closed Lost')
