with ${parts/delivered_lines},
weeks as (select distinct rep_id, rep_name, manager_name, week_start_date from activity_records),
reports (report, source_name, report_rows) as (
    select unnest(['weekly_rep_activity_dashboard', 'weekly_sales_progression_tracker']),
        'rep_activity', (select count(*) from weeks)
    union all
    select 'monthly_bookings_file', 'revenue_bookings', count(distinct (rep_id, last_day(close_date)))
    from deal_records where booking_status = 'Closed Won' and close_date is not null
    union all
    select 'monthly_forecasting_file', 'forecasting_data',
        count(distinct (manager_name, forecast_month)) + count(distinct (manager_name, forecast_month, rep_id))
    from forecast_records
    union all
    select 'monthly_commission_register', 'commission_quota', count(distinct (rep_id, last_day(quota_month)))
    from quota_records where rep_id is not null and quota_month is not null
),
flows as (
    select report, [count(line_id), count(line_id) - count(*) filter (reason = 'malformed'),
        count(*) filter (is_valid), report_rows] as sizes
    from reports left join lines using (source_name)
    group by report, report_rows
),
stages as (
    select report, unnest(['raw_extract', 'after_parsing', 'after_validation', 'final_output']) as stage,
        unnest([1, 2, 3, 4]) as stage_order, unnest(sizes) as row_count,
        unnest(list_prepend(null, sizes[:3])) as prev_count
    from flows
)
select *, row_count - prev_count as rows_delta,
    round((rows_delta / nullif(prev_count, 0) * 100)::decimal(38, 9), 2)::double as delta_pct,
    case when stage_order = 1 then 'Source stage' when prev_count = 0 then 'OK'
        when abs(rows_delta) > 0.05 * prev_count then 'ALERT: >5% row change - investigate'
        when abs(rows_delta) > 0.01 * prev_count then 'WARNING: >1% row change - review'
        else 'OK' end as validation_status
from stages
