with tiers (threshold, rate) as (values (-1e30, 0.04), (20000, 0.06), (50000, 0.09), (100000, 0.12)),
deals as (
    select * from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, rep_id desc,
        booking_date desc, booking_value desc, booking_status desc)
),
entries as (
    select rep_id, make_date(yr, mn, 1) as booking_month, commission_earned as paid
    from (${commission_tiered_register})
    union all by name
    select rep_id, date_trunc('month', booking_date)::date as booking_month, booking_value
    from deals where booking_status = 'Closed Won'
    union all by name
    select rep_id, booking_month, value_change from (${restate_changed_months})
),
rep_months as (
    select rep_id, booking_month, coalesce(sum(paid), 0) as paid_commission,
        coalesce(sum(booking_value), 0) as old_value,
        old_value + coalesce(sum(value_change), 0) as new_value
    from entries
    where rep_id is not null and booking_month is not null
    group by 1, 2
),
rated as (
    select *, (select max(rate) from tiers where old_value >= threshold) as old_rate,
        (select max(rate) from tiers where new_value >= threshold) as new_rate
    from rep_months
)
select rep_id, booking_month, old_value, new_value, old_rate <> new_rate as tier_changed,
    paid_commission, round(old_value * old_rate, 2) - paid_commission as register_correction,
    round(new_value * new_rate, 2) - round(old_value * old_rate, 2) as feed_effect,
    register_correction + feed_effect as adjustment,
    paid_commission + adjustment as restated_commission
from rated
where register_correction <> 0 or feed_effect <> 0
