WITH polls AS (
    SELECT response_id, feed_id, polled_at,
        lag(response_id) OVER (PARTITION BY feed_id ORDER BY polled_at) AS previous_id
    FROM {{answered_documents}}
    WHERE is_first AND document IS NOT NULL
    QUALIFY previous_id IS NOT NULL
), facts AS (
    SELECT response_id, metric, country_code, date, total
    FROM {{answered_entries}}
    WHERE is_last AND province = '' AND country_code IS NOT NULL AND total IS NOT NULL
), earlier AS (
    SELECT feed_id, polled_at, metric, country_code, date, total AS old_total
    FROM polls JOIN facts ON facts.response_id = previous_id
), later AS (
    SELECT feed_id, polled_at, metric, country_code, date, total AS new_total
    FROM polls JOIN facts USING (response_id)
)
SELECT feed_id, polled_at, metric, country_code, date,
    CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
        ELSE 'revised' END AS change,
    old_total, new_total
FROM earlier FULL JOIN later USING (feed_id, polled_at, metric, country_code, date)
WHERE old_total IS DISTINCT FROM new_total
