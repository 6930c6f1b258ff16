WITH mortality AS (
    SELECT * FROM {{annual_mortality_rate}}
    WHERE deaths IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY region_code, date)
), census AS (
    SELECT * FROM {{annual_population}}
    WHERE population <> 0
    QUALIFY line_no = max(line_no) OVER (PARTITION BY region_code, date)
)
SELECT mortality.region_code, mortality.date, deaths, deathsper1k AS published_rate,
    population, census.date AS population_date, 1000 * deaths / population AS computed_rate,
    published_rate - computed_rate AS rate_gap
FROM mortality
LEFT JOIN census ON census.region_code = mortality.region_code
    AND year(mortality.date) - year(census.date) BETWEEN 0 AND 9
WINDOW w AS (PARTITION BY mortality.region_code, mortality.date ORDER BY census.date DESC)
QUALIFY row_number() OVER w = 1
