SELECT *, IF(count(deaths) OVER w = 12, avg(deaths) OVER w, NULL) AS deaths_mean
FROM {{latest_deaths}}
WINDOW w AS (PARTITION BY region_code, age_band ORDER BY endend ROWS 11 PRECEDING)
