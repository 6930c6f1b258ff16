-- The last report of each region and day among those that have a ncumul_conf.
SELECT *
FROM region_reports
WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND ncumul_conf IS NOT NULL
QUALIFY report_id = max(report_id) OVER (PARTITION BY region_code, report_date)
