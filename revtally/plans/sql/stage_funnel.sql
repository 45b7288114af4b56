with stages (stage_order, stage) as (
    values (1, 'Prospecting'), (2, 'Qualified'), (3, 'Proposal'), (4, 'Negotiation'),
        (5, 'Contract'), (6, 'Signed')
),
deals as (
    select * from revenue_bookings
    qualify 1 = row_number() over (partition by deal_id order by updated_at desc, rep_id desc,
        booking_date desc, booking_value desc, booking_status desc, product_type desc, stage desc)
),
closed as (
    select product_type, booking_value, null as lost_at
    from deals where booking_status = 'Closed Won'
    union all
    select product_type, booking_value, stage_order
    from deals join stages using (stage) where booking_status = 'Closed Lost'
),
steps as (select *, unnest([1, 2, 3, 4, 5, 6]) as stage_order from closed)
select product_type, stage_order, stage,
    count(*) filter (lost_at is null or lost_at >= stage_order) as reached,
    count(*) filter (lost_at = stage_order) as lost,
    coalesce(sum(booking_value) filter (lost_at = stage_order), 0) as lost_value,
    round((100 - lost / nullif(reached, 0) * 100)::decimal(38, 9), 2)::double as conversion_pct
from steps join stages using (stage_order)
group by 1, 2, 3
