with ${parts/wins_and_quotas}
select rep_id, rep_name, manager_name,
    'Closed last quarter but not this quarter - performance review needed' as status
from reps
where rep_id in (
    select rep_id from wins where booking_date between date '2024-07-01' and date '2024-09-30'
    except
    select rep_id from wins where booking_date between date '2024-10-01' and date '2024-12-31'
)
