SELECT region_code, report_date, ncumul_deceased,
    ncumul_deceased * 100 / nullif(population_k, 0) AS deceased_per100k
FROM region_reports LEFT JOIN regions USING (region_code)
WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND ncumul_deceased IS NOT NULL
QUALIFY report_id = max(report_id) OVER (PARTITION BY region_code, report_date)
