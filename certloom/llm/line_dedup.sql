-- Lines, dropped lines and the hash of the remaining text of every document.
with lines as (
    select doc_id, pos, line,
        translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as key
    from (
        select doc_id, unnest(string_split(coalesce(text, ''), chr(10))) as line,
            generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as pos
        from documents
    )
), repeated as (
    select key, max(doc_id) as keeper
    from lines
    where length(key) >= 40
    group by key
    having count(distinct doc_id) >= 5
), marked as (
    select l.*, r.key is not null and l.doc_id != r.keeper as dropped
    from lines l left join repeated r on l.key = r.key
)
select doc_id, count(*) as n_lines, count(*) filter (where dropped) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by pos) filter (where not dropped), '')) as kept_sha256
from marked
group by doc_id
