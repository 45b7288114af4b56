with ${parts/wins_and_quotas},
figures as (
    select rep_id, month_start, in_deals, in_forecast, in_commission, coalesce(in_deals, 0) as d,
        coalesce(in_forecast, 0) as f, coalesce(in_commission, 0) as c
    from (select rep_id, month_start, sum(booking_value) as in_deals from wins group by all)
    full join (
        select rep_id, date_trunc('month', forecast_month)::date as month_start,
            max(actual_bookings) as in_forecast
        from forecasting_data group by all
    ) using (rep_id, month_start)
    full join (
        select rep_id, date_trunc('month', quota_month)::date as month_start,
            max(actual_bookings) as in_commission
        from commission_quota group by all
    ) using (rep_id, month_start)
)
select * exclude (d, f, c), greatest(d, f, c) - least(d, f, c) as spread,
    if(spread > 10000, 'Large variance - investigate', 'Minor variance - review') as status,
    case [abs(d - f) > 500, abs(d - c) > 500, abs(f - c) > 500]
        when [true, true, false] then 'deals'
        when [true, false, true] then 'forecast'
        when [false, true, true] then 'commission' end as odd_source
from figures
where rep_id is not null and month_start is not null and spread > 500
