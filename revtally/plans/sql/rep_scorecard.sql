with ${parts/wins_and_quotas},
facts as (
    select rep_id, week_start_date as day, calls_made from rep_activity
    union all by name
    select rep_id, booking_date as day, booking_status, booking_value from revenue_bookings
    union all by name
    select rep_id, month_start as day, quota as target from quotas
    union all by name
    select rep_id, forecast_month as day, abs(actual_bookings - cy_forecast) as miss, cy_forecast
    from forecasting_data where actual_bookings is not null
)
select reps.rep_id, manager_name, coalesce(sum(calls_made), 0)::bigint as calls,
    count(*) filter (booking_status = 'Closed Won') as won_deals,
    count(*) filter (booking_status = 'Closed Lost') as lost_deals,
    coalesce(sum(booking_value) filter (booking_status = 'Closed Won'), 0) as won_value,
    round((won_deals / nullif(won_deals + lost_deals, 0) * 100)::decimal(38, 9), 2)::double as win_rate_pct,
    coalesce(sum(target), 0) as quota,
    round((won_value / nullif(quota, 0) * 100)::decimal(38, 9), 2)::double as attainment_pct,
    round((sum(miss) / nullif(sum(abs(cy_forecast)), 0) * 100)::decimal(38, 9), 2)::double
        as forecast_error_pct
from reps left join facts on facts.rep_id = reps.rep_id and year(day) = 2024
group by 1, 2
