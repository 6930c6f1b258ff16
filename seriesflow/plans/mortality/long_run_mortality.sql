WITH annual AS (
    SELECT region_code, year(date) AS year, 'annual' AS source, deaths::DOUBLE AS deaths
    FROM {{annual_rate_check}}
), days AS (
    SELECT region_code, age_band, endend - unnest([0, 1, 2, 3, 4, 5, 6]) AS day, deaths
    FROM {{excess_mortality}}
), bands AS (
    SELECT region_code, count(DISTINCT age_band) AS n_bands FROM days GROUP BY ALL
), weekly AS (
    SELECT region_code, year(day) AS year, 'weekly' AS source, sum(deaths) / 7 AS deaths
    FROM days JOIN bands USING (region_code)
    GROUP BY region_code, year, n_bands
    HAVING count(*) = count(DISTINCT (age_band, day))
        AND count(*) = n_bands * dayofyear(make_date(year, 12, 31))
), years AS (
    FROM annual UNION ALL FROM weekly ANTI JOIN annual USING (region_code, year)
), rates AS MATERIALIZED (
    SELECT years.*, 1000 * deaths / arg_max(population, (date, line_no)) AS rate
    FROM years
    LEFT JOIN {{annual_population}} AS census ON census.region_code = years.region_code
        AND population <> 0 AND year - year(date) BETWEEN 0 AND 9
    GROUP BY years.region_code, year, source, deaths
)
SELECT own.region_code, own.year::INTEGER AS year, own.source, own.deaths, own.rate,
    IF(
        count(past.rate) FILTER (past.year >= own.year - 5) = 5
            AND avg(past.rate) FILTER (past.year >= own.year - 5) > 0,
        own.rate / avg(past.rate) FILTER (past.year >= own.year - 5),
        NULL
    ) AS rate_ratio,
    (max(past.year) FILTER (past.rate - own.rate > 1e-9))::INTEGER AS last_higher_year
FROM rates AS own
LEFT JOIN rates AS past ON past.region_code = own.region_code AND past.year < own.year
GROUP BY own.region_code, own.year, own.source, own.deaths, own.rate
