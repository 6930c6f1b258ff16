SELECT region_code, report_id, report_date, population_k * 1000 AS population
FROM region_reports LEFT JOIN regions USING (region_code)
