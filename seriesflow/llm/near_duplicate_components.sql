WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT row_no, doc_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) AS shingle FROM split
    UNION
    SELECT row_no, doc_id, words[1] FROM split WHERE len(words) = 1
), sets AS MATERIALIZED (
    SELECT row_no, split.doc_id, count(shingle) AS size
    FROM split LEFT JOIN shingles USING (row_no)
    GROUP BY ALL
), members AS (
    SELECT sets.*, shingle FROM sets JOIN shingles USING (row_no) WHERE sets.doc_id IS NOT NULL
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS linked
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.row_no, one.doc_id, one.size, other.row_no, other.doc_id, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, linked FROM links
    UNION
    SELECT reached.doc_id, links.linked FROM reached JOIN links ON links.doc_id = reached.linked
)
SELECT doc_id, size AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    component_id IS NOT DISTINCT FROM doc_id AS kept
FROM sets
LEFT JOIN (SELECT doc_id, min(linked) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
