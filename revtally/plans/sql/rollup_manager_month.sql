select manager_name, forecast_month, sum(cy_forecast) as cy_forecast,
    sum(actual_bookings) as actual_bookings, avg(attainment_ratio) as avg_attainment
from (${forecast_ratios})
group by all
