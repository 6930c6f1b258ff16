SELECT feed_id, metric, alpha3 AS countrycode, pos
FROM {{answered_elements}} JOIN countries ON country_code = alpha2
WHERE is_latest AND of_interest AND province = ''
