with ${parts/wins_and_quotas},
worked as (
    select rep_id, sum(calls_made)::bigint as total_calls,
        sum(meetings_booked)::bigint as total_meetings, sum(proposals_sent)::bigint as total_proposals,
        sum(deals_closed)::bigint as total_closed, sum(booking_value) as total_value
    from rep_activity
    group by all
)
select worked.*, count(quota) as quota_months, sum(quota) as total_quota, count(quota) > 0 as matched
from worked left join quotas on quotas.rep_id = worked.rep_id and month_start is not null
group by all
