WITH offered AS (
    SELECT *, report_date + unnest(range(14))::INTEGER AS date
    FROM {{hospital_readings}} JOIN regions USING (region_code)
    WHERE alpha2 IS NOT NULL AND population_k > 0
), holding AS (
    SELECT * FROM offered
    QUALIFY report_date = max(report_date) OVER (PARTITION BY region_code, date)
)
SELECT alpha2, date, count(*) AS n_regions, count(*) FILTER (date = report_date) AS n_fresh,
    sum(current_hosp)::BIGINT AS current_hosp, sum(population_k * 1000) AS covered_population,
    sum(current_hosp) * 100 / sum(population_k) AS hosp_per100k
FROM holding
GROUP BY ALL
