SELECT report_id, region_code, report_date, ncumul_deceased,
    coalesce(ncumul_deceased - lag(ncumul_deceased) OVER w, 0) AS new_deceased
FROM region_reports
WHERE region_code IS NOT NULL
WINDOW w AS (PARTITION BY region_code ORDER BY report_date NULLS LAST, report_id)
