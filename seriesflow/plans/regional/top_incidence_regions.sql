WITH rates AS (
    SELECT *, new_cases * 100 / population_k AS incidence
    FROM {{weekly_cases}} JOIN regions USING (region_code)
    WHERE new_cases IS NOT NULL AND alpha2 IS NOT NULL AND population_k > 0
)
SELECT alpha2, week_start, (row_number() OVER ranking)::INTEGER AS place,
    region_code, new_cases, incidence
FROM rates
WINDOW ranking AS (PARTITION BY alpha2, week_start ORDER BY round(incidence, 6) DESC, region_code)
QUALIFY place <= 5
