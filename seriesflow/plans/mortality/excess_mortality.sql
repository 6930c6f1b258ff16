WITH weekly AS {{latest_deaths}}, baseline AS (
    SELECT region_code, age_band, week(endend) AS week_no, avg(deaths) AS expected
    FROM weekly
    WHERE isoyear(endend) BETWEEN 2015 AND 2019
    GROUP BY ALL
    HAVING count(*) >= 3
), recent AS (
    SELECT *, least(week(endend), 52) AS week_no FROM weekly WHERE isoyear(endend) >= 2020
)
SELECT region_code, age_band, endend, deaths, expected, deaths - expected AS excess,
    deaths / nullif(expected, 0) AS death_ratio,
    sum(excess) OVER (PARTITION BY region_code, age_band ORDER BY endend) AS total_excess
FROM recent LEFT JOIN baseline USING (region_code, age_band, week_no)
