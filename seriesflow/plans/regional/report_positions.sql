SELECT report_id, region_code, report_date, row_number() OVER w - 1 AS position
FROM region_reports
WHERE region_code IS NOT NULL
WINDOW w AS (PARTITION BY region_code ORDER BY report_date NULLS LAST, report_id)
