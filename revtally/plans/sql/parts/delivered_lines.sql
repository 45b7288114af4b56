-- Common table expressions over the delivered files. `lines` has each data line of a current file
-- with its cleansed fields in the list `f` and its fault, if any, in `reason`.
-- A layout's types are one letter per field: text, int, money, rate or date.
layouts (source_name, header, types) as (
    values
    ('rep_activity', 'rep_id,rep_name,manager_name,week_start_date,calls_made,meetings_booked,proposals_sent,deals_closed,revenue,record_status', 'tttdiiiimt'),
    ('sponsorship_export', 'account_id,account_name,sponsorship_level,event_name,sponsorship_revenue,booth_size_sqft,speaking_session,region,consecutive_years,record_status', 'ttttmittit'),
    ('revenue_bookings', 'deal_id,account_id,rep_id,rep_name,manager_name,region,create_date,close_date,Opp_Amt,booking_status,Opp_Note,record_status', 'ttttttddmttt'),
    ('forecasting_data', 'rep_id,rep_name,manager_name,forecast_month,cy_forecast,fb_forecast,actual_bookings,product_type,region,record_status', 'tttdmmmttt'),
    ('commission_quota', 'rep_id,rep_name,manager_name,month,quota,actual_bookings,commission_rate,record_status', 'tttdmmrt')
),
deliveries as (
    select source_name, period_start, max(file_id) as file_id,
        coalesce(bool_or(arrived_at <= due_at), false) as on_time
    from export_files join layouts using (source_name)
    group by all
),
data_lines as (
    select *,
        case when regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*')
            then regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        end as quoted_fields
    from export_lines join deliveries using (file_id) join layouts using (source_name)
    where line_text not in ('', header)
),
quoted_cells as (
    select line_id, source_name, header, types, unnest(quoted_fields) as quoted,
        generate_subscripts(quoted_fields, 1) as position
    from data_lines
    where len(quoted_fields) = len(types)
),
cells as (
    select line_id, source_name, position, string_split(header, ',')[position] as field,
        types[position] as declared,
        nullif(trim(if(quoted like '"%', replace(quoted[2:-2], '""', '"'), quoted), ' '), '') as cell,
        regexp_full_match(cell, '-?[0-9]{1,9}') as is_int,
        regexp_full_match(cell, '-?[0-9]{1,16}(\.[0-9]{1,2})?') as is_money,
        regexp_full_match(cell, '-?[0-9]{1,2}(\.[0-9]{1,4})?') as is_rate,
        regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            and coalesce(try_cast(cell as date) >= date '0001-01-01', false) as is_date
    from quoted_cells
),
judged as (
    select line_id, list(cell order by position) as f,
        bool_and(cell is null or case declared when 'i' then is_int when 'm' then is_money
            when 'r' then is_rate when 'd' then is_date else true end) as fits,
        bool_or(field = 'record_status' and cell in ('Test', 'Deleted')) as is_void,
        bool_or(field in ('rep_id', 'account_id') and cell is null) as lacks_key,
        bool_or(declared in ('i', 'm', 'r') and try_cast(cell as double) < 0
            or declared = 'r' and try_cast(cell as double) > 1) as is_out_of_range
    from cells
    group by line_id
),
lines as (
    select line_id, file_id, source_name, period_start, line_text, f, is_out_of_range,
        case when fits is not true then 'malformed' when is_void then 'test_or_deleted'
            when lacks_key then 'missing_key' when is_out_of_range then 'out_of_range' end as reason,
        fits is true and is_void is not true as is_valid
    from data_lines left join judged using (line_id)
),
checked_deliveries as (
    select d.*, count(line_id) as data_lines, count(*) filter (is_valid) as valid_records,
        count(line_id) > 0 and 2 * count(line_id) >= lag(count(line_id), 1, 0)
            over (partition by d.source_name order by d.period_start) as complete
    from deliveries d left join lines using (file_id)
    group by d.source_name, d.period_start, d.file_id, d.on_time
),
activity_records as (
    select file_id, period_start, f[1] as rep_id, f[2] as rep_name, f[3] as manager_name,
        try_cast(f[4] as date) as week_start_date,
        coalesce(try_cast(f[5] as int), 0) as calls_made,
        coalesce(try_cast(f[6] as int), 0) as meetings_booked,
        coalesce(try_cast(f[7] as int), 0) as proposals_sent,
        coalesce(try_cast(f[8] as int), 0) as deals_closed,
        coalesce(try_cast(f[9] as decimal(18, 2)), 0) as revenue
    from lines where is_valid and source_name = 'rep_activity'
),
sponsorship_records as (
    select file_id, period_start, f[1] as account_id, f[2] as account_name,
        f[3] as sponsorship_level, f[4] as event_name,
        coalesce(try_cast(f[5] as decimal(18, 2)), 0) as sponsorship_revenue,
        coalesce(try_cast(f[6] as int), 0) as booth_size_sqft,
        case lower(f[7]) when 'yes' then true when 'no' then false end as speaking_session,
        f[8] as region, coalesce(try_cast(f[9] as int), 0) as consecutive_years
    from lines where is_valid and source_name = 'sponsorship_export'
),
deal_records as (
    select file_id, period_start, f[1] as deal_id, f[2] as account_id, f[3] as rep_id,
        f[4] as rep_name, f[5] as manager_name, f[6] as region,
        try_cast(f[7] as date) as create_date, try_cast(f[8] as date) as close_date,
        coalesce(try_cast(f[9] as decimal(18, 2)), 0) as amount, f[10] as booking_status
    from lines where is_valid and source_name = 'revenue_bookings'
),
forecast_records as (
    select file_id, period_start, f[1] as rep_id, f[2] as rep_name, f[3] as manager_name,
        try_cast(f[4] as date) as forecast_month,
        coalesce(try_cast(f[5] as decimal(18, 2)), 0) as cy,
        coalesce(try_cast(f[6] as decimal(18, 2)), 0) as fb,
        coalesce(try_cast(f[7] as decimal(18, 2)), 0) as actual, f[8] as product_type, f[9] as region
    from lines where is_valid and source_name = 'forecasting_data'
),
quota_records as (
    select line_id, f[1] as rep_id, f[2] as rep_name, f[3] as manager_name,
        try_cast(f[4] as date) as quota_month,
        coalesce(try_cast(f[5] as decimal(18, 2)), 0) as quota,
        coalesce(try_cast(f[6] as decimal(18, 2)), 0) as actual_bookings,
        coalesce(try_cast(f[7] as decimal(6, 4)), 0)::decimal(6, 4) as commission_rate
    from lines where is_valid and source_name = 'commission_quota'
)
