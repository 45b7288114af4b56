with ${parts/delivered_lines}
select period_start,
    (2 - count(*) filter (on_time))::int as late_sources,
    (2 - count(*) filter (complete))::int as short_sources,
    if(late_sources + short_sources > 0, 'held', 'published') as outcome,
    sum(c.valid_records)::bigint as valid_records,
    sum(c.data_lines - c.valid_records)::bigint as exception_lines
from checked_deliveries c
where source_name in ('rep_activity', 'sponsorship_export')
group by period_start
