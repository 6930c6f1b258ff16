SELECT feed_id, polled_at, metric, pos, country_code, date, total
FROM {{answered_entries}}
WHERE is_first AND province = '' AND country_code IS NOT NULL
