WITH tracker AS MATERIALIZED (
    SELECT feed_id, countrycode, date, confirmed, deaths FROM {{reported_series}}
), wide AS (
    SELECT *, iso_code AS countrycode FROM {{daily_lines}}
    WHERE iso_code IN (SELECT alpha3 FROM countries WHERE of_interest)
), days AS (
    SELECT feed_id, countrycode, date, new_tests, hosp_patients,
        coalesce(source, 'wide') AS case_source,
        IF(source IS NULL, total_cases, confirmed) AS confirmed,
        IF(source IS NULL, total_deaths, deaths) AS deaths
    FROM (FROM tracker FULL JOIN wide USING (feed_id, countrycode, date))
    LEFT JOIN (SELECT DISTINCT feed_id, countrycode, 'tracker' AS source FROM tracker)
        USING (feed_id, countrycode)
), weeks AS (
    SELECT feed_id, countrycode, date + ahead::INTEGER AS date, sum(new_tests)::BIGINT AS tests_7d
    FROM days, range(7) AS steps (ahead)
    GROUP BY ALL
    HAVING count(new_tests) = 7
)
SELECT feed_id, countrycode, date, case_source, confirmed, deaths, confirmed - earlier AS cases_7d,
    tests_7d, IF(tests_7d > 0, cases_7d / tests_7d, NULL) AS cases_per_test,
    1e6 / nullif(population, 0) * tests_7d AS tests_per_million,
    1e6 / nullif(population, 0) * hosp_patients AS hosp_per_million
FROM days
LEFT JOIN (SELECT feed_id, countrycode, date + 7 AS date, confirmed AS earlier FROM days)
    USING (feed_id, countrycode, date)
LEFT JOIN weeks USING (feed_id, countrycode, date)
LEFT JOIN {{population_dim}} USING (countrycode)
