-- Every successful response, with its body as `document` if that is a JSON object.
SELECT * EXCLUDE (body),
    IF(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL) AS document,
    row_number() OVER (PARTITION BY feed_id, polled_at ORDER BY priority, response_id) = 1
        AS is_first,
    is_first AND polled_at = max(polled_at) OVER (PARTITION BY feed_id) AS is_latest
FROM tracker_responses
WHERE status = 200
