with ${parts/delivered_lines},
split as (
    select *, string_split(header, ',') as standard,
        case when regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') then [
            trim(if(q like '"%', replace(q[2:-2], '""', '"'), q), ' ')
            for q in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] end as texts
    from export_lines join deliveries using (file_id) join layouts using (source_name)
    where line_text <> ''
),
first_lines as (
    select file_id, line_text, header, string_split(lower(header), ',') as known,
        [translate(t, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') for t in texts] as spelled
    from split
    qualify line_id = min(line_id) over (partition by file_id)
),
headers as (
    select file_id, if(is_header, line_text, header) as own_header, if(is_header, spelled, known) as names
    from (select *, len([n for n in spelled if list_contains(known, n)]) >= 2 as is_header from first_lines)
),
named as (
    select line_id, file_id, source_name, types, texts, names, unnest(standard) as field,
        generate_subscripts(standard, 1) as position
    from split join headers using (file_id)
    where line_text not in (header, own_header)
),
placed as (
    select *, list_position(names, lower(field)) as place, nullif(texts[place], '') as cell,
        coalesce(len(texts) = len(names), false) and (cell is null or case types[position]
            when 'i' then regexp_full_match(cell, '-?[0-9]{1,9}')
            when 'm' then regexp_full_match(cell, '-?[0-9]{1,16}(\.[0-9]{1,2})?')
            when 'r' then regexp_full_match(cell, '-?[0-9]{1,2}(\.[0-9]{1,4})?')
            when 'd' then regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                and coalesce(try_cast(cell as date) >= date '0001-01-01', false)
            else true end) as fits
    from named
),
outcomes as (
    select line_id, file_id, source_name,
        case when not bool_and(fits) then 'malformed'
            when bool_or(field = 'record_status' and cell in ('Test', 'Deleted')) then 'test_or_deleted'
            else 'loaded' end as outcome,
        coalesce(list(field order by position) filter (place is null), []) as absent_columns,
        max(cell) filter (field = 'rep_id') as rep_id,
        max(cell) filter (field = 'account_id') as account_id,
        max(try_cast(cell as date))
            filter (field in ('week_start_date', 'close_date', 'forecast_month', 'month')) as record_date,
        max(try_cast(coalesce(cell, '0') as decimal(18, 2))) filter (place is not null
            and field in ('revenue', 'sponsorship_revenue', 'Opp_Amt', 'actual_bookings')) as amount
    from placed
    group by all
)
select * replace (
    if(outcome = 'loaded', rep_id, null) as rep_id,
    if(outcome = 'loaded', account_id, null) as account_id,
    if(outcome = 'loaded', record_date, null) as record_date,
    if(outcome = 'loaded', amount, null) as amount)
from outcomes
