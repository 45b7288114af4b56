with ${parts/delivered_lines},
resendings as (
    select file_id, source_name, period_start, header,
        lag(file_id) over (partition by source_name, period_start order by file_id) as replaced_file_id
    from export_files join layouts using (source_name)
    qualify replaced_file_id is not null
),
counted as (
    select r.file_id, line_text, source_name, period_start, replaced_file_id,
        count(*) filter (l.file_id = replaced_file_id) as times_before,
        count(*) filter (l.file_id = r.file_id) as times_after
    from resendings r join export_lines l on l.file_id in (r.file_id, replaced_file_id)
    where line_text not in ('', header)
    group by all
)
select *, case 0 when times_before then 'added' when times_after then 'removed' else 'recounted' end
    as change
from counted
where times_before <> times_after
