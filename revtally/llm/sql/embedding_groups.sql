with recursive
usable as materialized (
    select vec_id, embedding::double[] as v
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        and len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links as (
    select a.vec_id as one, b.vec_id as other
    from usable a join usable b on a.vec_id <> b.vec_id
    where case when len(a.v) = len(b.v) then list_cosine_similarity(a.v, b.v) >= 0.95 end
),
reached (vec_id, target) as (
    select vec_id, vec_id from embeddings
    union
    select vec_id, other from reached join links on one = target
)
select
    vec_id,
    (select count(*) from links where one = vec_id) as n_links,
    min(target) as component_id,
    vec_id = min(target) as kept
from reached
group by vec_id
