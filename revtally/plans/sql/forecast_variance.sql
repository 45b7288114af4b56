select * exclude (product_type, region),
    actual_bookings::decimal(28, 2) - cy_forecast as cy_variance_abs,
    round((cy_variance_abs / nullif(cy_forecast, 0) * 100)::decimal(38, 9), 2)::double as cy_variance_pct,
    actual_bookings::decimal(28, 2) - fb_forecast as fb_variance_abs,
    round((fb_variance_abs / nullif(fb_forecast, 0) * 100)::decimal(38, 9), 2)::double as fb_variance_pct,
    case
        when cy_forecast < 0 and actual_bookings is not null
            or cy_forecast > 0 and abs(cy_variance_abs) <= 0.05 * cy_forecast::decimal(28, 2)
            then 'Accurate (<5% variance)'
        when cy_forecast > 0 and abs(cy_variance_abs) <= 0.15 * cy_forecast::decimal(28, 2)
            then 'Acceptable (5-15% variance)'
        else 'Inaccurate (>15% variance) - review forecast methodology' end as forecast_accuracy
from forecasting_data
