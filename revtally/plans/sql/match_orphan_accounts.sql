-- Edits are counted in code points, while levenshtein() counts bytes. So each character of a pair
-- of names is first replaced by a single byte that stands for it.
with orphans as (
    select account_id, any_value(system) as system,
        min(nullif(lower(trim(account_name, ' ')), '')) as name
    from (
        select 'sponsorship' as system, account_id, account_name from sponsorship_export
        union all
        select 'bookings', account_id, account_name from booked_accounts
    ) entries
    where account_id is not null
    group by account_id
    having count(distinct entries.system) = 1
),
pairs as (
    select s.account_id as sponsorship_account_id, b.account_id as booked_account_id,
        s.name as sponsorship_name, b.name as booked_name,
        array_to_string(list_distinct(string_split(s.name || b.name, '')), '') as alphabet,
        array_to_string([chr(code::int) for code in range(1, 128)], '') as single_bytes
    from orphans s join orphans b on abs(length(s.name) - length(b.name)) <= 2
    where s.system = 'sponsorship' and b.system = 'bookings' and levenshtein(s.name, b.name) <= 8
)
select * exclude (alphabet, single_bytes),
    levenshtein(translate(sponsorship_name, alphabet, single_bytes),
        translate(booked_name, alphabet, single_bytes))::int as distance
from pairs
where distance <= 2
