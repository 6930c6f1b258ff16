SELECT feed_id, iso_code, date,
    (date - min(date) FILTER (total_cases >= 100) OVER w)::INTEGER AS day_no,
    total_cases, total_cases * 1e6 / nullif(population, 0) AS cases_per_million
FROM {{daily_lines}} LEFT JOIN {{population_dim}} ON countrycode = iso_code
WHERE total_cases IS NOT NULL
WINDOW w AS (PARTITION BY feed_id, iso_code)
QUALIFY day_no >= 0
