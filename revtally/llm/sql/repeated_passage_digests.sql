with
texts as (select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents),
numbered as (select doc_id, len(words) as n, unnest(words) as word, unnest(range(len(words))) as pos from texts),
windows as (
    select *, string_agg(word, ' ') over (
        partition by doc_id order by pos rows between current row and 12 following) as passage
    from numbered
),
judged as (select *, pos + 13 <= n and doc_id > min(doc_id) over (partition by passage) as repeated from windows),
covered as (
    select *, bool_or(repeated) over (partition by doc_id order by pos rows 12 preceding) as removed
    from judged
)
select
    doc_id,
    count(word) as n_words,
    count(*) filter (removed) as n_removed,
    sha256(coalesce(string_agg(word, ' ' order by pos) filter (not removed), '')) as kept_sha256
from documents left join covered using (doc_id)
group by doc_id
