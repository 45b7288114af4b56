with ${parts/delivered_lines}
select if(grouping(rep_id) = 1, 'manager', 'rep') as level, manager_name, rep_id, forecast_month,
    sum(cy) as cy_forecast, sum(fb) as fb_forecast, sum(actual) as actual_bookings,
    sum(actual) - sum(cy) as cy_variance, sum(actual) - sum(fb) as fb_variance,
    (sum(actual) - sum(cy)) / nullif(sum(cy), 0) as cy_variance_ratio,
    avg(actual / nullif(cy, 0)) as avg_attainment
from forecast_records
group by manager_name, forecast_month, rollup (rep_id)
