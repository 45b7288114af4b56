with ${parts/delivered_lines}
select line_id, file_id, source_name, period_start, reason,
    if(is_valid, 'flagged', 'rejected') as action, line_text
from lines
where reason is not null
