WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT row_no, concat_ws(
        ' ', unnest(words[:-4]), unnest(words[2:-3]), unnest(words[3:-2]), unnest(words[4:])
    ) AS shingle
    FROM split WHERE len(words) >= 4
    UNION
    SELECT row_no, array_to_string(words, ' ') FROM split WHERE len(words) BETWEEN 1 AND 3
), sets AS MATERIALIZED (
    SELECT row_no, split.doc_id, count(shingle) AS size
    FROM split LEFT JOIN shingles USING (row_no)
    GROUP BY ALL
), members AS (
    SELECT sets.*, shingle FROM sets JOIN shingles USING (row_no)
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS linked, other.doc_id AS linked_id,
        2 * count(*) = one.size + other.size AS is_equal
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.row_no, one.size, other.row_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    FROM links
    UNION
    SELECT reached.row_no, links.linked, links.linked_id, false
    FROM reached JOIN links ON links.row_no = reached.linked
)
SELECT doc_id, size AS n_shingles, coalesce(min(linked_id), doc_id) AS component_id,
    coalesce(min(linked_id) FILTER (is_equal), doc_id) AS representative_id
FROM sets LEFT JOIN reached USING (row_no)
GROUP BY row_no, doc_id, size
