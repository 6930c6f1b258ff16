SELECT region_code, report_date, report_id, current_hosp,
    count(*) OVER (PARTITION BY region_code) AS n_reports,
    current_hosp * 100 / nullif(population_k, 0) AS hosp_per100k
FROM region_reports LEFT JOIN regions USING (region_code)
WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND current_hosp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY report_date DESC, report_id DESC) = 1
