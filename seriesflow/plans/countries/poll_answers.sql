SELECT feed_id, polled_at, priority, response_id, mirror_host
FROM {{answered_documents}}
WHERE is_first
