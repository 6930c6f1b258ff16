SELECT region_code, report_id, report_date
FROM region_reports
WHERE region_code IN (
    SELECT region_code FROM regions JOIN countries USING (alpha2) WHERE of_interest
)
