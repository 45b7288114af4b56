with years as (
    select event[:-6] as series, event[-4:]::int as yr, account_id,
        coalesce(sum(sponsorship_revenue), 0) as paid
    from (select *, trim(event_name, ' ') as event from sponsorship_export)
    where account_id is not null and regexp_full_match(event, '(?s).+ [0-9]{4}')
    group by all
),
next_years as (select series, yr - 1 as yr, account_id, paid as paid_next from years)
select series, yr, count(paid) as sponsors, count(paid + paid_next) as renewed,
    count(*) filter (paid is null) as new_sponsors, sum(paid) as revenue,
    coalesce(sum(paid_next) filter (paid is not null), 0) as renewed_revenue,
    round((renewed / nullif(sponsors, 0) * 100)::decimal(38, 9), 2)::double as renewal_pct,
    round((renewed_revenue / nullif(revenue, 0) * 100)::decimal(38, 9), 2)::double as net_retention_pct
from years full join next_years using (series, yr, account_id)
group by series, yr
having count(paid) > 0 and count(paid_next) > 0
