with contracts as (
    select * replace (nullif(trim(event_name, ' '), '') as event_name,
        nullif(trim(sponsorship_level, ' '), '') as sponsorship_level,
        coalesce(sponsorship_revenue, 0) as sponsorship_revenue)
    from sponsorship_export
)
select event_name, sponsorship_level, count(*) as contracts, count(distinct account_id) as sponsors,
    sum(sponsorship_revenue) as revenue,
    count(*) filter (regexp_full_match(speaking_session, ' *[Yy][Ee][Ss] *')) as speaking_sessions,
    count(*) filter (booth_size_sqft > 0) as booths,
    coalesce(sum(booth_size_sqft) filter (booth_size_sqft > 0), 0)::bigint as booth_sqft,
    sum(sponsorship_revenue) filter (booth_size_sqft > 0) / nullif(booth_sqft, 0) as revenue_per_sqft,
    revenue / nullif(sum(revenue) over (partition by event_name), 0) as share_of_event
from contracts
group by 1, 2
