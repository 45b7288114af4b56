select account_id, max(activity_date) as last_activity_date,
    (date '2024-12-02' - last_activity_date)::int as days_since_activity,
    count(*) filter (activity_type = 'meeting') as meetings_held,
    count(*) filter (activity_type = 'proposal_sent') as proposals_sent
from activity_log
group by account_id
