SELECT feed_id, metric, pos, country_code, province, date, total
FROM {{answered_entries}}
WHERE is_latest
