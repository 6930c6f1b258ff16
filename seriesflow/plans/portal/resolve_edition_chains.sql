WITH RECURSIVE editions AS {{editions}}, walks(start, here, path) AS (
    SELECT url, url, []::VARCHAR[] FROM editions
    UNION ALL
    SELECT start, next_url, list_append(path, here)
    FROM walks JOIN editions ON url = here
    WHERE next_url IS NOT NULL AND NOT list_contains(path, here)
)
SELECT start AS url,
    CASE WHEN list_contains(path, here) THEN 'loop' WHEN editions.url IS NULL THEN 'dead_link'
        ELSE 'resolved' END AS outcome,
    IF(outcome = 'loop', NULL, here) AS final_url,
    IF(outcome = 'loop', NULL, len(path))::INTEGER AS hops,
    IF(outcome = 'resolved', editions.download_url, NULL) AS download_url
FROM walks LEFT JOIN editions ON editions.url = here
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY start)
