with recursive named as (
    select distinct account_id, regexp_replace(lower(account_name), '[^\pL\p{Nd}]', '', 'g') as name
    from (
        select account_id, account_name from sponsorship_export
        union all
        select account_id, account_name from booked_accounts
    )
),
links (one, other) as (
    select a.account_id, b.account_id from named a join named b using (name) where name <> ''
    union select old_account_id, new_account_id from account_redirects
    union select new_account_id, old_account_id from account_redirects
),
reach (account_id, reached) as (
    select id, id from (select account_id as id from named union select one from links)
    where id is not null
    union
    select account_id, other from reach join links on one = reached where other is not null
)
select account_id, min(reached) as cluster_id, count(*) as cluster_size from reach group by all
