with ${parts/delivered_lines},
tallies as (
    select source_name, position::int as position, field as column_name, count(cell) as filled,
        [count(*) filter (is_int), count(*) filter (is_money), count(*) filter (is_rate),
            count(*) filter (is_date), count(*) filter (lower(cell) in ('yes', 'no')),
            count(cell)] as fitting
    from cells
    group by all
),
chosen as (
    select *, if(filled = 0, 6, list_position([100 * n >= 95 * filled for n in fitting], true)) as pick
    from tallies
)
select source_name, position, column_name,
    ['int', 'money', 'rate', 'date', 'boolean', 'string'][pick] as inferred_type,
    filled as filled_values, filled - fitting[pick] as misfit_values
from chosen
