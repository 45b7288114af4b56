with stays as (
    select *
    from (select distinct deal_id, changed_at, update_id, stage from deal_updates
        where not is_delete and stage is not null)
    qualify stage is distinct from lag(stage) over (partition by deal_id order by changed_at, update_id)
),
steps as (
    select deal_id, stage as from_stage, lead(stage) over history as to_stage,
        (epoch_us(lead(changed_at) over history) - epoch_us(changed_at)) / 86400e6 as days
    from stays
    window history as (partition by deal_id order by changed_at, update_id)
)
select from_stage, to_stage, count(*) as moves, count(distinct deal_id) as deals,
    avg(days) as avg_days, median(days) as median_days,
    count(*) / sum(count(*)) over (partition by from_stage) as share
from steps
where to_stage is not null
group by from_stage, to_stage
