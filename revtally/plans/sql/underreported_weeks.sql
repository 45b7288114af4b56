with logged as (${stream_weekly_activity}),
reported as (
    select rep_id, date_trunc('week', week_start_date)::date as week_start,
        (sum(calls_made) filter (calls_made >= 0))::bigint as calls_made,
        (sum(meetings_booked) filter (meetings_booked >= 0))::bigint as meetings_booked,
        (sum(proposals_sent) filter (proposals_sent >= 0))::bigint as proposals_sent
    from rep_activity
    group by 1, 2
)
select r.*, calls as calls_made_in_log, meetings as meetings_booked_in_log,
    proposals as proposals_sent_in_log,
    if(calls > calls_made, calls - calls_made, 0)
        + if(meetings > meetings_booked, meetings - meetings_booked, 0)
        + if(proposals > proposals_sent, proposals - proposals_sent, 0) as unreported_contacts
from reported r join logged l on l.rep_id = r.rep_id and week_start_date = week_start
where unreported_contacts > 0
