SELECT feed_id, metric, country_code, date,
    max(total) FILTER (province = '') AS country_total,
    (sum(total) FILTER (province <> ''))::BIGINT AS province_sum,
    count(*) FILTER (province <> '') AS n_provinces,
    coalesce(country_total, province_sum) AS total
FROM {{answered_entries}}
WHERE is_latest AND is_last
    AND country_code IS NOT NULL AND province IS NOT NULL AND total IS NOT NULL
GROUP BY feed_id, metric, country_code, date
