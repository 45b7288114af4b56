select account_id, deal_id, booking_value, stage, created_date, last_activity_date,
    days_since_activity, meetings_held, proposals_sent,
    case when meetings_held is null then 'No activity recorded - at risk'
        when days_since_activity > 60 then 'Stale >60 days - likely lost'
        when days_since_activity > 30 then 'Stale 30-60 days - needs follow-up' end as deal_health
from revenue_bookings left join (${parts/account_contacts}) using (account_id)
where booking_status <> 'Closed Won' and booking_status <> 'Closed Lost' and deal_health is not null
