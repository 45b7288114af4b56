select rep_id, rep_name, manager_name, total_calls, total_meetings, total_proposals, total_closed,
    call_to_close_pct, week_start_date
from (${kpi_weekly_rollup})
