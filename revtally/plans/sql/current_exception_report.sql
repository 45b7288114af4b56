with this_run as (${parts/account_flags}),
arrived_files as (select * from export_files where arrived_at <= '2024-11-25 06:00:00'),
previous_run as (with export_files as (from arrived_files) from (${parts/account_flags})),
both_runs as (
    select account_id, t.sponsorship_revenue, t.booked_revenue, t.discrepancy,
        coalesce(t.flag, 'ok') as flag, p.discrepancy as prev_discrepancy,
        coalesce(p.flag, 'ok') as prev_flag
    from this_run t full join previous_run p using (account_id)
)
select *, case 'ok' when flag then 'cleared' when prev_flag then 'new' else 'standing' end as state
from both_runs
where flag <> 'ok' or prev_flag <> 'ok'
