with months as (
    select rep_id, last_day(forecast_month) as forecast_month,
        coalesce(max(actual_bookings), 0) as amount
    from forecasting_data
    where rep_id is not null and forecast_month is not null
    group by 1, 2
)
select *,
    amount - lag(amount) over (partition by rep_id order by forecast_month)
        as mom_revenue_change,
    sum(amount) over (partition by rep_id, year(forecast_month) order by forecast_month)
        as running_ytd_bookings
from months
