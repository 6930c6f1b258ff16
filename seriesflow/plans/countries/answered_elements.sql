-- Every element of both location arrays of every successful response.
WITH lists AS (
    SELECT * EXCLUDE (document), json_extract(document, '$.confirmed.locations[*]') AS items,
        'confirmed' AS metric
    FROM {{answered_documents}}
    UNION ALL
    SELECT * EXCLUDE (document), json_extract(document, '$.deaths.locations[*]'), 'deaths'
    FROM {{answered_documents}}
), elements AS (
    SELECT * EXCLUDE (items), unnest(items) AS item,
        (generate_subscripts(items, 1) - 1)::INTEGER AS pos
    FROM lists
), typed AS (
    SELECT * EXCLUDE (item), item ->> 'country_code' AS country_code,
        item ->> 'province' AS province,
        try_cast(item -> 'history' AS MAP(VARCHAR, BIGINT)) AS history
    FROM elements
)
SELECT *, pos = max(pos) OVER (PARTITION BY response_id, metric, country_code, province) AS is_last
FROM typed
