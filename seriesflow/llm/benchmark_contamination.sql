WITH texts AS (
    SELECT doc_id AS id, text, true AS is_document FROM documents
    UNION ALL
    SELECT item_id, text, false FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_document, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE NOT is_document AND width > 0
), tokens AS (
    SELECT row_no, id, is_document, len(words) AS n_words, unnest(range(len(words))) AS place,
        unnest(words) AS word
    FROM split
), windows AS (
    SELECT row_no, id, is_document, width, place, string_agg(word, ' ') OVER (
        PARTITION BY row_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS passage
    FROM tokens JOIN widths ON is_document OR width = least(n_words, 10)
    QUALIFY place + width <= n_words
), occurrences AS (
    SELECT doc.row_no, doc.place, doc.width, item.row_no AS item_row, item.id AS item_id,
        doc.place - item.place AS shift,
        doc.place - row_number() OVER (
            PARTITION BY doc.row_no, item_row, shift ORDER BY doc.place
        ) AS run
    FROM windows AS doc JOIN windows AS item USING (passage)
    WHERE doc.is_document AND NOT item.is_document
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list_distinct(list(item_id::VARCHAR))), ',') AS items
    FROM (SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no FROM occurrences)
    GROUP BY row_no
), longest AS (
    SELECT row_no, max(n_words) AS longest_match
    FROM (
        SELECT row_no, count(*) + max(width) - 1 AS n_words
        FROM occurrences GROUP BY row_no, item_row, shift, run
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated, coalesce(longest_match, 0) AS longest_match
FROM split LEFT JOIN hits USING (row_no) LEFT JOIN longest USING (row_no)
WHERE is_document
