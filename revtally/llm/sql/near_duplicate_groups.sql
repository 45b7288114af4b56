with recursive
texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
),
numbered as (select doc_id, len(words) as n, unnest(words) as word, unnest(range(len(words))) as pos from texts),
shingles as (
    select distinct doc_id, concat_ws(' ', word, lead(word) over along) as shingle
    from numbered
    window along as (partition by doc_id order by pos)
    qualify n = 1 or lead(word) over along is not null
),
sizes as (select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id),
shared as (
    select a.doc_id as one, b.doc_id as other, count(*) as n
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id <> b.doc_id
    group by all
),
links as (
    select one, other
    from shared join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
),
reached (doc_id, target) as (
    select doc_id, doc_id from sizes
    union
    select doc_id, other from reached join links on one = target
)
select doc_id, n_shingles, min(target) as component_id, doc_id = min(target) as kept
from sizes join reached using (doc_id)
group by doc_id, n_shingles
