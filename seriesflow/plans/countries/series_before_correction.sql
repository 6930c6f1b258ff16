WITH series AS {{reported_series}}
SELECT *, false AS is_copy FROM series
UNION ALL
SELECT series.* REPLACE (alpha2 || '2' AS countrycode), true
FROM series
SEMI JOIN (SELECT * FROM workbooks WHERE kind = 'corrected_deaths') USING (feed_id, alpha2)
