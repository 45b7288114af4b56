with valued as (
    select deal_id, product_type, booking_value,
        quantile_disc(booking_value, 0.5) over (partition by product_type) as median_value
    from revenue_bookings
    where booking_value is not null
)
select *,
    quantile_disc(abs(booking_value - median_value), 0.5) over (partition by product_type)
        as median_deviation,
    if(booking_value > median_value, 'high', 'low') as side
from valued
qualify abs(booking_value - median_value) > 8 * median_deviation
