select *, actual_bookings / nullif(cy_forecast, 0) as attainment_ratio,
    actual_bookings - cy_forecast as cy_variance,
    cy_variance / nullif(cy_forecast, 0) as cy_variance_ratio
from forecasting_data
