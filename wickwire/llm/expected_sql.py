"""DuckDB reference SQL that computes the expected results of the corpus queries by joining directly on words."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
with recursive worded as (
    select doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') as words from documents
), shingles as (
    select distinct doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from worded where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), overlapping as (
    select a.doc_id as a, b.doc_id as b, count(*) as shared from shingles a join shingles b using (shingle) group by all
), links as (
    select a, b from overlapping join sizes x on x.doc_id = a join sizes y on y.doc_id = b
    where 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached as (
    select doc_id, doc_id as other from documents
    union
    select doc_id, b from reached join links on a = other
)
select doc_id, n_shingles, min(other) as component_id, doc_id = min(other) as kept
from sizes join reached using (doc_id) group by doc_id, n_shingles
"""

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

DECONTAMINATION = f"""
with worded as (
    select doc_id, {_ALPHANUMERIC_WORDS} as words from documents
), items as (
    select item_id::varchar as item_id, {_ALPHANUMERIC_WORDS} as words, least(len(words), 10) as width from benchmark
), windows as (
    select item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from items where width > 0
), runs as (
    select doc_id, width, unnest(range(1, len(words) - width + 2)) as place,
        unnest([array_to_string(words[i:i + width - 1], ' ') for i in range(1, len(words) - width + 2)]) as run
    from worded join (select distinct width from windows) on width <= len(words)
), hits as (
    select doc_id, item_id, unnest(range(place, place + width)) as word from runs join windows using (width, run)
), found as (
    select doc_id, count(distinct word) as n_hit, list_sort(list(distinct item_id)) as ids from hits group by doc_id
)
select doc_id, len(words) as n_words, coalesce(found.n_hit, 0) as n_hit, coalesce(len(ids), 0) as n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) as items_sha256, found.n_hit is not null as contaminated
from worded left join found using (doc_id)
"""
