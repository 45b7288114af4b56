with ${parts/delivered_lines}
select * rename (cy as cy_forecast, fb as fb_forecast, actual as actual_bookings)
from forecast_records
