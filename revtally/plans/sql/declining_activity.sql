select distinct rep_id, rep_name, 'Activity declining 3+ consecutive weeks' as flag
from (${kpi_wow_trend})
qualify calls_wow_delta < 0 and lag(calls_wow_delta) over (partition by rep_id
    order by week_start_date nulls first, rep_name nulls first) < 0
