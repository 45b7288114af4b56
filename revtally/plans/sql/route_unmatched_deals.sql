with ${parts/wins_and_quotas}
select case when deal_id is null then 'no_bookings' when listed then 'matched' else 'no_quota' end
        as route,
    deal_id, rep_id, month_start, booking_value, quota as monthly_quota
from wins full join (select *, true as listed from quotas) using (rep_id, month_start)
