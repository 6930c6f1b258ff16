SELECT feed_id, alpha2, countrycode, date, confirmed, deaths
FROM {{answered_series}}
WHERE is_latest
