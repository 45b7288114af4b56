with ${parts/delivered_lines},
numbers as (
    select line_id, field, file_id, lines.source_name, period_start,
        try_cast(cell as decimal(20, 4)) as value,
        case when declared = 'm' then 1000000 when declared = 'r' then 1
            when lines.source_name = 'rep_activity' then 500 end as highest
    from lines join cells using (line_id)
    where is_valid and declared in ('i', 'm', 'r')
)
select * exclude (highest), if(value < 0, 'low', 'high') as side
from numbers
where value < 0 or value > highest
