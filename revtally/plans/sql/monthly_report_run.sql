with ${parts/delivered_lines},
feeds (source_name, report) as (
    values ('revenue_bookings', 'monthly_bookings_file'),
        ('forecasting_data', 'monthly_forecasting_file'),
        ('commission_quota', 'monthly_commission_register')
)
select report, period_start, not on_time as late, not complete as short,
    if(on_time and complete, 'published', 'held') as outcome,
    valid_records, data_lines - valid_records as exception_lines
from checked_deliveries join feeds using (source_name)
