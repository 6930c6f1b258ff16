SELECT country_code, alpha3, count(*) AS n_locations, count(DISTINCT feed_id) AS n_feeds
FROM {{answered_elements}}
LEFT JOIN countries
    ON alpha2 = translate(country_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE country_code IS NOT NULL
GROUP BY ALL
