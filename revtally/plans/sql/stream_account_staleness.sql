select account_id, min(activity_date) over (partition by account_id) as first_activity_date,
    activity_date as last_activity_date, activity_type as last_activity_type, rep_id as last_rep_id,
    (date '2024-12-02' - activity_date)::int as days_since_activity,
    case when days_since_activity > 60 then 'Stale >60 days - likely lost'
        when days_since_activity > 30 then 'Stale 30-60 days - needs follow-up'
        else 'Active' end as health
from activity_log
where account_id is not null and activity_date is not null
qualify 1 = row_number() over (partition by account_id order by activity_date desc, activity_id desc)
