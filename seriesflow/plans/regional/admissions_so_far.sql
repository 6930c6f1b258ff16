SELECT report_id, region_code, report_date, new_hosp, (sum(new_hosp) OVER w)::BIGINT AS total_hosp
FROM region_reports
WHERE region_code IS NOT NULL
WINDOW w AS (PARTITION BY region_code ORDER BY report_date NULLS LAST, report_id)
