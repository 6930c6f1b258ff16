WITH RECURSIVE split AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS word_list
    FROM documents
), judged AS (
    SELECT lang AS part, concat(
        if(len(word_list) < 200, 'A', ''),
        if(100 * len(list_distinct(word_list)) < 50 * len(word_list), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 3 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
    ) AS failed,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM split
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter
    FROM orders JOIN unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
        ON NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders WHERE length(filter_order) = 5
), fates AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS is_gone
    FROM judged, steps
)
SELECT part, filter_order, step,
    count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
    count(*) FILTER (fails AND NOT is_gone) AS removed,
    count(*) FILTER (fails AND is_gone) AS redundant,
    count(*) FILTER (failed = letter) AS unique_fails,
    count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
    count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step, letter
