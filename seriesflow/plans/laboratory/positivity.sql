SELECT region_code, date, newtested AS tests, count(*) OVER last_week AS n_days,
    sum(newtestedpositive) OVER last_week / nullif(sum(newtested) OVER last_week, 0)
        AS positivity_7d,
    sum(newtested) OVER so_far AS total_tests,
    total_tests * 100 / nullif(population_k, 0) AS total_per100k
FROM {{delivered_outcome_counts}} LEFT JOIN regions USING (region_code)
WHERE newtested IS NOT NULL
WINDOW so_far AS (PARTITION BY region_code ORDER BY date),
    last_week AS (PARTITION BY region_code ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
