select rep_id, date_trunc('week', activity_date)::date as week_start_date,
    count(distinct activity_id) as activities,
    count(distinct activity_id) filter (activity_type = 'call') as calls,
    count(distinct activity_id) filter (activity_type = 'meeting') as meetings,
    count(distinct activity_id) filter (activity_type = 'proposal_sent') as proposals,
    count(distinct account_id) as accounts
from activity_log
where rep_id is not null and activity_date is not null
group by all
