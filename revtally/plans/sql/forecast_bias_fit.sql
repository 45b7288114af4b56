with plotted as (
    select manager_name, unnest(['cy', 'fb']) as kind,
        unnest([cy_forecast, fb_forecast])::double as x, actual_bookings::double as y
    from forecasting_data
)
select manager_name, kind, count(*) as points, sum(x * y) / sum(x * x) as slope,
    sqrt(avg(pow(y - x, 2))) as rmse,
    pow(sum(x * y), 2) / nullif(sum(x * x) * sum(y * y), 0) as explained
from plotted
where x > 0 and y is not null
group by all
