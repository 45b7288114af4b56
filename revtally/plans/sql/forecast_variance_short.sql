select * exclude (manager_name, cy_variance_abs, fb_variance_abs, forecast_accuracy)
from (${forecast_variance})
