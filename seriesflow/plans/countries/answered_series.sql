-- Both metrics of the configured countries in every successful response.
SELECT response_id, is_latest, feed_id, alpha2, alpha3 AS countrycode, date,
    max(total) FILTER (metric = 'confirmed') AS confirmed,
    max(total) FILTER (metric = 'deaths') AS deaths
FROM {{answered_entries}} JOIN countries ON country_code = alpha2
WHERE of_interest AND province = '' AND is_last
GROUP BY ALL
HAVING count(DISTINCT metric) = 2
