with ${parts/delivered_lines},
resent as (
    select source_name, count(*) as periods
    from (select source_name from export_files group by source_name, period_start having count(arrived_at) > 1)
    group by source_name
),
faults as (
    select source_name, avg((reason is not distinct from 'malformed')::int) as malformed,
        avg((is_valid and is_out_of_range is true)::int) as out_of_range
    from lines
    group by source_name
)
select source_name, count(*) as periods, coalesce(any_value(resent.periods), 0) as resent_periods,
    round((avg(on_time::int) * 100)::decimal(38, 9), 2)::double as on_time_pct,
    round((avg(complete::int) * 100)::decimal(38, 9), 2)::double as complete_pct,
    sum(data_lines)::bigint as total_lines,
    round((any_value(malformed) * 100)::decimal(38, 9), 2)::double as malformed_pct,
    round((any_value(out_of_range) * 100)::decimal(38, 9), 2)::double as out_of_range_pct
from checked_deliveries left join resent using (source_name) left join faults using (source_name)
group by source_name
